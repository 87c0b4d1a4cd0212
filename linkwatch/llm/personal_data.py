"""Find personal data by weak supervision, with DataFrame functions only.

Wide patterns give candidate spans. Labelers vote on each: a format check, a
gazetteer of prefixes and endings, and cue words just before it. Expectation
maximisation over the counted vote patterns estimates how far each labeler can be
trusted and how likely each pattern is personal data. With these likelihoods as
soft labels, a naive Bayes classifier over features of the span itself is counted
from all candidates. It adds spans to those that pass their format check outright.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkwatch.llm.spans import matches
from linkwatch.llm.tables import stored

DIGITS = "regexp_replace(s.text, '[^0-9]', '')"
LUHN = f"aggregate(transform(split(reverse({DIGITS}), ''), (c, i) -> cast(c as int) * (1 + i % 2)), 0L, (a, x) -> a + x div 10 + x % 10) % 10 = 0"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data. ``valid``, ``listed`` and ``cue`` are SQL conditions over a span ``s`` and the text ``before`` it.

    Spans of a ``basic`` kind that are valid are always reported.
    """

    name: str
    pattern: str
    valid: str
    listed: str
    cues: str
    basic: bool = True


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true",
         r"s.text rlike '[.](com|org|net|edu|gov|info|io|eu|de|fr|es|uk|it|nl|ch|at|be)$'", "mail|contact|write|reach"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", "forall(split(s.text, '[.]'), p -> length(ltrim('0', p)) <= 3 and cast(right(p, 9) as int) <= 255)",
         r"s.text rlike '^(1[0-9]{0,2}|2[0-4]?[0-9]?|[3-9][0-9]?)[.]'", "ip|address|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", f"length({DIGITS}) between 12 and 19 and {LUHN}", "s.text rlike '^(4|5[1-5]|3[47]|6)'", "card|visa|master|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", f"length({DIGITS}) between 9 and 15", r"s.text rlike '^[+](1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])'", "tel|phone|call|mobile|fax"),
    Kind("local_phone", r"(?<![0-9+(.-])(?<!\+[0-9]{1,3}[\x20.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])", f"length({DIGITS}) = 10", "s.text rlike '^[(]?[2-9]'", "tel|phone|call|mobile|fax", False),
    Kind("account", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){3,7}(?![A-Za-z0-9])", f"length({DIGITS}) >= 10", "s.text rlike '^(AT|BE|CH|DE|ES|FR|GB|IT|NL|PT)'", "iban|account|bank|konto|compte|cuenta", False),
    Kind("person_number", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "not s.text rlike '^(000|666|9)|-00-|-0000$'", "s.text rlike '^[0-7]'", "ssn|social|security|number", False),
)
BASIC = tuple(k.name for k in KINDS if k.basic)
VOTES = ("valid", "listed", "cue")
#: Characters before a span in which a cue word counts.
NEAR = 40
#: Likelihood from which the classifier adds a span.
SURE = 0.9


def candidates(text: str) -> Column:
    """All candidate spans of column ``text`` with their votes and features."""
    found = []
    for rank, kind in enumerate(KINDS):
        column = f"spans_{kind.name}"
        before = f"lower(substring({text}, greatest(1, s.start - {NEAR - 1}), least({NEAR}, s.start)))"
        found.append(F.expr(f"""transform({column}, s -> named_struct(
            'start', s.start, 'rank', {rank}, 'end', s.end, 'kind', '{kind.name}', 'valid', {kind.valid}, 'listed', {kind.listed},
            'cue', {before} rlike '{kind.cues}', 'length', least(length(s.text), 40), 'digits', least(length({DIGITS}), 20)))"""))
    return F.concat(*found)


def reliabilities(patterns: Iterable[tuple[str, tuple[bool, ...], int]], rounds: int = 50) -> dict[tuple[str, tuple[bool, ...]], float]:
    """Likelihood of personal data for each (kind, votes), from their counts, by expectation maximisation.

    Every labeler has one rate of voting yes on personal data and one on other
    spans; every kind has its own share. Both start from trusting the labelers.
    """
    patterns = list(patterns)
    yes, no = [0.8] * len(VOTES), [0.2] * len(VOTES)
    share = {kind: 0.5 for kind, _, _ in patterns}
    likely: dict[tuple[str, tuple[bool, ...]], float] = {}
    for _ in range(rounds):
        for kind, votes, _ in patterns:
            a, b = share[kind], 1 - share[kind]
            for v, p, q in zip(votes, yes, no):
                a, b = a * (p if v else 1 - p), b * (q if v else 1 - q)
            likely[kind, votes] = a / (a + b)
        total = sum(n * likely[k, v] for k, v, n in patterns)
        others = sum(n for *_, n in patterns) - total
        for i in range(len(VOTES)):
            yes[i] = (sum(n * likely[k, v] for k, v, n in patterns if v[i]) + 0.8) / (total + 1)
            no[i] = (sum(n * (1 - likely[k, v]) for k, v, n in patterns if v[i]) + 0.2) / (others + 1)
        for kind in share:
            own = [(n, likely[k, v]) for k, v, n in patterns if k == kind]
            share[kind] = (sum(n * p for n, p in own) + 0.5) / (sum(n for n, _ in own) + 1)
    return likely


def number_map(values: dict[str, float]) -> Column:
    """A map literal for lookups in expressions; never empty."""
    return F.create_map(*(F.lit(x) for pair in ({"": 0.0} | values).items() for x in pair))


#: Features of a span: no labeler's vote alone decides.
FEATURES = ("concat(s.kind, ' length ', s.length)", "concat(s.kind, ' digits ', s.digits)", "concat(s.kind, ' votes ', s.valid, s.listed, s.cue)")


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its ``key`` and ``spans`` (start, rank, end, kind), by start, then order of KINDS.

    Positions count code points from 0, ends are exclusive. A null text reads as empty and has none.
    """
    read = docs.select(F.col(key).alias("own_id"), F.coalesce(F.col(text), F.lit("")).alias("own_text"))
    matched = read.withColumns({f"spans_{k.name}": matches("own_text", k.pattern) for k in KINDS})
    spans = stored(matched.select("own_id", candidates("own_text").alias("spans")), "candidate-spans")

    each = spans.select(F.explode("spans").alias("s"))
    patterns = [(r[0], (r[1], r[2], r[3]), r[4]) for r in each.groupBy("s.kind", *(f"s.{v}" for v in VOTES)).count().collect()]
    likely = {f"{kind} {''.join(str(v).lower() for v in votes)}": p for (kind, votes), p in reliabilities(patterns).items()}
    soft = F.element_at(number_map(likely), F.expr("concat(s.kind, ' ', s.valid, s.listed, s.cue)"))
    counted = each.select(soft.alias("p"), F.explode(F.array(*map(F.expr, FEATURES))).alias("feature")).groupBy("feature")
    counts = counted.agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    total = sum(r["yes"] for r in counts) / len(FEATURES) + 1, sum(r["no"] for r in counts) / len(FEATURES) + 1
    prior = log(total[0] / total[1])
    weights = {r["feature"]: log((r["yes"] + 0.5) / (r["no"] + 0.5)) - prior for r in counts}

    odds = " + ".join(f"coalesce(element_at(weights, {f}), 0D)" for f in FEATURES)
    basic = ", ".join(f"'{name}'" for name in BASIC)
    # A basic kind is its format: only the other kinds are open to the classifier.
    kept = f"if(s.kind in ({basic}), s.valid, s.valid and {prior} + {odds} >= {log(SURE / (1 - SURE))})"
    chosen = F.expr(f"array_sort(transform(filter(spans, s -> {kept}), s -> named_struct('start', s.start, 'rank', s.rank, 'end', s.end, 'kind', s.kind)))")
    return spans.withColumn("weights", number_map(weights)).select(F.col("own_id").alias(key), chosen.alias("spans"))
