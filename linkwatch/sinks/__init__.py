"""Writers: versioned tables, keyed change logs and the newsletter text file."""
