"""Finding and masking personal data by weak supervision.

E-mail addresses, IP addresses, card and phone numbers have fixed forms and are found
by pattern. Secrets such as passwords and tokens have none: every long mixed run of letters
and digits is a candidate, and so is whatever an announcing word and a sign introduce. On these
labelers vote by shape, by a gazetteer of words that announce secrets, and by context. Expectation-maximisation over the counts of vote
patterns estimates how reliable each labeler is; the posteriors train a logistic
classifier, which decides on each span. All work on texts is column expressions; only the
counts of vote patterns, a fixed number of rows, come to the driver.
"""

from __future__ import annotations

from math import exp, log, prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
#: Words that announce a secret.
GAZETTEER = ("password", "passwd", "pwd", "passphrase", "token", "secret", "api_key", "api key", "apikey", "access_key",
             "private_key", "credential", "bearer", "passwort", "kennwort", "mot de passe", "contraseña", "clave")
#: A value right after an announcing word and a sign, quotes and blanks left out. The short tests stand first.
_ANNOUNCED = (r"""(?<=[=:\x20"'])(?<=[=:]\x20{0,2}["']?)(?<=(?i:%s)["']?\x20{0,2}[=:]\x20{0,2}["']?)"""
              r"""[^\s"',;<>]*[^\s"',;<>.)]""") % "|".join(GAZETTEER)
#: Patterns find the same spans as their plain forms without trying a long run from each of its characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": _ANNOUNCED + r"|(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{12,}+",
}
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
VOTES = ("shape", "mixture", "gazetteer", "context")
SPAN = "struct<kind: string, start: int, end: int, shape: int, mixture: int, gazetteer: int, context: int>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def value(i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    places = F.sequence(F.lit(1), F.length(digits))
    return F.aggregate(places, F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = _digits(match)
    return {
        "email": F.lit(True),
        "ip": match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$"),
        "card": F.when(F.length(digits).between(16, 19), _passes_luhn(digits)).otherwise(False),
        "phone": F.length(digits).between(8, 15),
        "secret": F.lit(True),
    }[kind]


def _votes(match: Column, before: Column) -> list[Column]:
    """1 for a secret, -1 against, 0 for no opinion."""
    vote = lambda yes, no: F.when(yes, 1).when(no, -1).otherwise(0)
    start = F.lower(F.right(before, F.lit(24)))
    named = F.exists(F.array(*map(F.lit, GAZETTEER)), lambda word: F.contains(start, word))
    never = F.lit(False)
    share = F.length(_digits(match)) * 100 / F.length(match)
    return [vote(match.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), match.rlike("[_-].*[_-]")),
            vote(share.between(25, 90), share < 10), vote(named, never),
            vote(start.rlike("[=:]\\s*[\"']?$"), start.rlike("[\\p{L},.]\\s$"))]


def find_spans(text: Column, kind: str) -> Column:
    """Spans of one kind in code points, leftmost first and without overlap, with the labelers' votes.

    A text falls into its matches and the pieces between them, whose lengths give the places.
    """
    pattern = PATTERNS[kind]
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))

    def step(state: Column, part: Column) -> Column:
        before, match = part["before"], part["match"]
        start = state["at"] + F.length(before)
        end = start + F.coalesce(F.length(match), F.lit(0))
        votes = _votes(match, before) if kind == "secret" else [F.lit(0)] * 4
        span = F.struct(F.lit(kind), start, end, *votes).cast(SPAN)
        found = F.when(match.isNotNull() & _valid(kind, match), F.concat(state["found"], F.array(span)))
        return F.struct(end.alias("at"), found.otherwise(state["found"]).alias("found"))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    return F.when(text.rlike(pattern), F.aggregate(parts, start, step, lambda state: state["found"])).otherwise(none)


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a span with each pattern of votes is a secret, by expectation-maximisation.

    Labelers are taken as independent given the truth. The majority vote is the first guess.
    """
    truth = {p: 0.9 if sum(p) > 0 else 0.1 for p in patterns}
    for _ in range(rounds):
        total = sum(patterns.values()) + 2.0
        sides = []
        for side in (lambda t: t, lambda t: 1 - t):
            weight = {p: n * side(truth[p]) for p, n in patterns.items()}
            mass = sum(weight.values()) + 1.0
            chance = [{v: (sum(w for p, w in weight.items() if p[i] == v) + 1 / 3) / mass for v in (-1, 0, 1)}
                      for i in range(len(VOTES))]
            sides.append((mass / total, chance))
        for p in patterns:
            yes, no = (prior * prod(c[v] for c, v in zip(chance, p)) for prior, chance in sides)
            truth[p] = yes / (yes + no)
    return truth


def train_span_classifier(patterns: dict[tuple[int, ...], int], steps: int = 500) -> list[float]:
    """Weights of a logistic classifier on the votes, the last being its offset."""
    truth, total = estimate_reliability(patterns), max(1, sum(patterns.values()))
    weights = [1.0] * len(VOTES) + [-1.0]
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for p, n in patterns.items():
            x = (*p, 1)
            error = 1 / (1 + exp(-sum(w * v for w, v in zip(weights, x)))) - truth[p]
            slope = [s + error * v * n / total for s, v in zip(slope, x)]
        weights = [w - s for w, s in zip(weights, slope)]
    return weights


def find_personal_data(documents: DataFrame, certainty: float = 0.5) -> DataFrame:
    """Add ``base`` and ``spans`` to each row of ``documents``.

    ``base`` holds the spans found by pattern and ``spans`` those and the secrets, as structs
    with ``kind, start, end`` in code points, end exclusive, ordered by kind and start. Null
    and empty texts have none. Columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    secrets = find_spans(text, "secret")
    votes = documents.select(F.inline(secrets)).groupBy(*VOTES).count().collect()
    weights = train_span_classifier({tuple(r[v] for v in VOTES): r["count"] for r in votes})
    least = log(certainty / (1 - certainty))
    score = lambda s: sum((s[v] * w for v, w in zip(VOTES, weights)), F.lit(weights[-1]))
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"),
                                                                s["end"].alias("end")))
    base = F.concat(*(plain(find_spans(text, kind)) for kind in BASE_KINDS))
    return (documents.withColumn("base", base)
            .withColumn("spans", F.concat("base", plain(F.filter(secrets, lambda s: score(s) >= least)))))


def mask(text: Column, spans: Column) -> Column:
    """Replace each span by its kind in angle brackets; a span inside or across an earlier one joins it."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def step(state: Column, span: Column) -> Column:
        start, end = span["start"], span["end"]
        piece = F.concat(F.substring(text, state["at"] + 1, start - state["at"]), F.lit("<"), span["kind"], F.lit(">"))
        return F.struct(F.greatest(state["at"], end).alias("at"), F.concat(
            state["done"], F.when(start >= state["at"], piece).otherwise(F.lit(""))).alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    masked = F.aggregate(ordered, start, step,
                         lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
