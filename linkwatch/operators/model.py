"""The model call: one request per prompt row, inside Spark tasks.

``make_client`` is called once per task and returns a function
``ask(system, user) -> raw answer text``. Rows reach Python in Arrow batches
through ``mapInPandas``; only rows that need an answer should be passed in, as
Catalyst cannot push filters through the Python step.

Model output is not repeatable, and Spark may run a task twice; callers must
write the result to a table once and build on that table (see
``linkwatch.plans.complete``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

ANSWER_SCHEMA = "id long, raw string, answered_at timestamp, failure string"

Ask = Callable[[str, str], str]


# Tasks that ask the model at the same time.
CONCURRENCY = 32


def capture_answers(prompts: DataFrame, make_client: Callable[[], Ask], concurrency: int = CONCURRENCY) -> DataFrame:
    """``(id, system, user)`` prompts -> ``(id, raw, answered_at, failure)``, one row per call.

    The prompts are dealt to ``concurrency`` tasks. A call that fails has no
    ``raw`` answer but the reason as its ``failure``; the others go on.
    """

    def answer(ask: Ask, system: str, user: str) -> tuple[str | None, str | None]:
        try:
            return ask(system, user), None
        except Exception as error:
            return None, f"model call failed ({type(error).__name__})"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ask = make_client()
        for pdf in batches:
            calls = [answer(ask, s, u) for s, u in zip(pdf["system"], pdf["user"])]
            yield pd.DataFrame({
                "id": pdf["id"].astype("int64"), "raw": [raw for raw, _ in calls], "answered_at": pd.Timestamp.now(tz="UTC"),
                "failure": [failure for _, failure in calls],
            })

    return prompts.select("id", "system", "user").repartition(concurrency, "id").mapInPandas(run, ANSWER_SCHEMA)
