"""Personal data in documents: fixed patterns, and further spans found by weak supervision.

Mail addresses, IP addresses, card numbers and phone numbers in international
form are found by pattern and check. Looser patterns propose further spans:
phone numbers in national form and secrets. Three labelers vote on every span,
the sure ones included: a strict pattern, a gazetteer and the words before it.
Expectation-maximisation over the counts of each vote pattern estimates how
reliable each labeler is. The resulting probabilities train a naive Bayes
classifier on the shape of a span and its surroundings, which decides.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from servq.llm.store import stored, whole_text

# Each pattern starts where a run of its characters starts, or where the last match ended,
# and never gives characters back: time stays in proportion to the text.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A cheap test that a text can have a match at all.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}
LOOSE = {
    "phone": r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-]{1,2}[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+",
}
LOOSE_HINTS = {"phone": r"[0-9]{3}[\x20.-][0-9]{4}(?![0-9])", "secret": r"(?<![A-Za-z0-9_/+-])(?=[A-Za-z_/+-]*+[0-9])[A-Za-z0-9_/+-]{20,}+"}

# Strict forms, known values and telling words, by kind.
STRICT = {
    "email": r"^[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}$",
    "ip": r"^(?:[1-9][0-9]{0,2}|0)(?:\.(?:[1-9][0-9]{0,2}|0)){3}$",
    "card": r"^(?:[0-9]{4}[\x20-]?){3}[0-9]{1,7}$",
    "phone": r"^(?:\+[0-9]{1,3}[\x20-]?)?(?:\([0-9]{3}\)\x20|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}$",
    "secret": r"^(?:[0-9a-f]{32,}|AKIA[0-9A-Z]{16}|(?:sk|ghp|pk)[-_][A-Za-z0-9_-]{16,})$",
}
GAZETTEER = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?:10\.|127\.|192\.168\.|172\.(?:1[6-9]|2[0-9]|3[01])\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+(?:1|33|34|44|49)[\x20(-]|\(?(?:800|888|877|866|212|213|310|312|415|555|617|646|650|718|917)\b)",
    "secret": r"^(?:AKIA|ASIA|AIza|ghp_|gho_|sk-|sk_live_|pk_live_|xox[abp]-|eyJ)",
}
CONTEXT = {
    "email": r"(?i)(?:e-?mail|contact|write|@|mailto)\W*$",
    "ip": r"(?i)(?:ip|host|server|address|from)\W*$",
    "card": r"(?i)(?:card|visa|account|payment|number)\W*$",
    "phone": r"(?i)(?:phone|tel|call|mobile|fax|cell)\W*$",
    "secret": r"(?i)(?:token|secret|api[_-]?key|key|password|passwd|pwd|bearer|credential)[\"']?\s*[:=]?\s*[\"']?$",
}
KINDS = list(BASE)
SPAN = "struct<kind:string,at:int,till:int,value:string,before:string,after:string>"
CLASS_NAMES = ("length", "digits", "before", "after", "mixed")
LABELERS = 3
# Matches whose places are added up together.
RUN = 256


def quoted(pattern: str) -> str:
    """A pattern as an SQL string."""
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(value: str, name: str, body: str) -> str:
    """SQL for `body` with `name` standing for `value`, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def running(values: str, step: str, zero: str = "0") -> str:
    """SQL for what each place of an array has before it: `step` joins `{0}` and `{1}`, from `zero` on.

    An array that grows is copied at every element, so runs of RUN elements are
    added up on their own and then moved on by what lies before them. Time stays in
    proportion to the array, however many matches a text has.
    """
    last = "{0}[size({0}) - 1]"
    one_run = f"aggregate(slice(v, r * {RUN} + 1, {RUN}), array({zero}), (a, x) -> concat(a, array({step.format(last.format('a'), 'x')})))"
    all_runs = f"transform(sequence(0, (size(v) - 1) div {RUN}), r -> {one_run})"
    starts = f"aggregate(w, array({zero}), (a, x) -> concat(a, array({step.format(last.format('a'), last.format('x'))})))"
    moved = f"flatten(transform(w, (run, r) -> transform(slice(run, 1, size(run) - 1), x -> {step.format('s[r]', 'x')})))"
    return let(values, "v", let(all_runs, "w", let(starts, "s", moved)))


def matches(kind: str, pattern: str, hint: str) -> str:
    """SQL for all matches of a pattern in `text` with their places, counted in code points."""
    pieces = f"struct(regexp_extract_all(text, {quoted(pattern)}, 0) as found, split(text, {quoted(pattern)}, -1) as gaps)"
    lengths = "transform(p.found, (f, i) -> length(p.gaps[i]) + length(f))"
    spans = f"""transform(p.found, (f, i) -> struct(
        '{kind}' as kind, begins[i] + length(p.gaps[i]) as at, begins[i] + length(p.gaps[i]) + length(f) as till,
        f as value, right(p.gaps[i], 24) as before, left(p.gaps[i + 1], 1) as after))"""
    none = f"cast(array() as array<{SPAN}>)"
    return f"case when text rlike {quoted(hint)} then {let(pieces, 'p', let(running(lengths, '{0} + {1}'), 'begins', spans))} else {none} end"


def apart(spans: str, others: str) -> str:
    """SQL for the spans that overlap none of the others.

    In the order of their starts, a span overlaps another one if an earlier one
    ends after its start, or a later one starts before its end.
    """
    events = f"array_sort(concat(transform({others}, (x, i) -> struct(x.at as at, -1 as i, x.till as till)), transform({spans}, (x, i) -> struct(x.at as at, i as i, x.till as till))))"
    ends = running("transform(e, x -> if(x.i < 0, x.till, 0))", "greatest({0}, {1})")
    starts = f"reverse({running('transform(reverse(e), x -> if(x.i < 0, x.at, 2147483647))', 'least({0}, {1})', '2147483647')})"
    free = "filter(transform(e, (x, k) -> if(x.i >= 0 and before[k] <= x.at and after[k] >= x.till, x.i, -1)), i -> i >= 0)"
    kept = let(events, "e", let(ends, "before", let(starts, "after", free)))
    return f"case when size({spans}) = 0 or size({others}) = 0 then {spans} else transform({kept}, i -> {spans}[i]) end"


def digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def luhn(digits: str) -> str:
    """SQL for whether the last digit is the Luhn check digit of the others."""
    doubled = "cast(substring('0246813579', cast(substring(d, i, 1) as int) + 1, 1) as int)"
    plain = "cast(substring(d, i, 1) as int)"
    total = f"aggregate(sequence(1, length(d)), 0, (a, i) -> a + case when (length(d) - i) % 2 = 1 then {doubled} else {plain} end)"
    return let(digits, "d", f"length(d) between 13 and 19 and {total} % 10 = 0")


CHECKS = {
    "email": "true",
    "ip": "forall(split(x.value, r'\\.'), n -> length(ltrim('0', n)) <= 3 and cast(right(n, 9) as int) <= 255)",
    "card": luhn(digits("x.value")),
    "phone": f"length({digits('x.value')}) between 9 and 15",
}


def find_spans(documents: DataFrame) -> DataFrame:
    """doc_id, `base` spans that passed their checks and `loose` ones that overlap none of them."""
    base = "concat(" + ", ".join(f"filter({matches(k, BASE[k], HINTS[k])}, x -> {CHECKS[k]})" for k in KINDS) + ")"
    loose = "concat(" + ", ".join(matches(k, LOOSE[k], LOOSE_HINTS[k]) for k in LOOSE) + ")"
    rows = documents.select("doc_id", whole_text().alias("text")).withColumns({"base": F.expr(base), "_loose": F.expr(loose)})
    # A span of letters alone is a long word, no secret.
    rows = rows.withColumn("_loose", F.expr("filter(_loose, x -> x.kind != 'secret' or x.value rlike '[0-9]')"))
    return rows.select("doc_id", "base", F.expr(apart("_loose", "base")).alias("loose"))


def by_kind(rules: dict[str, str], value: str) -> str:
    return "case x.kind " + " ".join(f"when '{k}' then {value} rlike {quoted(p)}" for k, p in rules.items()) + " end"


def votes_and_shape(span: str = "x") -> str:
    """SQL for a span's votes (1 yes, 0 no) and the classes that the classifier sees."""
    share = "cast(4 * length(regexp_replace(x.value, '[^0-9]', '')) / length(x.value) as int)"
    kind_of = "case when {0} = '' then 'edge' when {0} rlike '[0-9]' then 'digit' when {0} rlike '[A-Za-z]' then 'letter' when {0} rlike r'\\s' then 'blank' else 'sign' end"
    shape = [
        "cast(least(length(x.value) div 4, 16) as string)",
        f"cast({share} as string)",
        kind_of.format("right(rtrim(x.before), 1)"),
        kind_of.format("x.after"),
        "cast(x.value rlike '[A-Z]' and x.value rlike '[a-z]' as string)",
    ]
    votes = [by_kind(STRICT, "x.value"), by_kind(GAZETTEER, "x.value"), by_kind(CONTEXT, "x.before")]
    voted = " || ".join(f"case when {v} then '1' else '0' end" for v in votes)
    return f"struct({voted} as votes, array({', '.join(shape)}) as shape)"


def estimate(counts: list[tuple[str, int]], rounds: int = 50) -> dict[str, float]:
    """The probability of each vote pattern to mark personal data, by expectation-maximisation.

    `counts` holds each pattern of one kind once, so at most 2 ** LABELERS rows.
    The start takes the labelers for better than chance; counts are smoothed, so
    that few spans leave their reliabilities near that start.
    """
    share, right, wrong = 0.5, [0.8] * LABELERS, [0.2] * LABELERS

    def chance(votes: str, rates: list[float]) -> float:
        return math.prod(r if v == "1" else 1 - r for v, r in zip(votes, rates, strict=True))

    sure: dict[str, float] = {}
    for _ in range(rounds):
        for votes, _n in counts:
            yes, no = share * chance(votes, right), (1 - share) * chance(votes, wrong)
            sure[votes] = yes / (yes + no)
        hits = sum(n * sure[v] for v, n in counts)
        total = sum(n for _, n in counts)
        share = (hits + 1) / (total + 2)
        right = [(sum(n * sure[v] for v, n in counts if v[i] == "1") + 8) / (hits + 10) for i in range(LABELERS)]
        wrong = [(sum(n * (1 - sure[v]) for v, n in counts if v[i] == "1") + 2) / (total - hits + 10) for i in range(LABELERS)]
    return sure


def train(spans: DataFrame) -> dict[str, float]:
    """Weights of the span classifier, by 'kind/class/value'; spans has kind, votes, shape.

    Only counts come to the driver: one per vote pattern, and one per value of
    a class. Both are bounded by the patterns, however many spans there are.
    """
    counted: dict[str, list[tuple[str, int]]] = {}
    for r in spans.groupBy("kind", "votes").count().collect():
        counted.setdefault(r["kind"], []).append((r["votes"], r["count"]))
    sure = {f"{kind}/{votes}": p for kind, counts in counted.items() for votes, p in estimate(counts).items()}
    if not sure:
        return {}
    weighted = spans.withColumn("p", literal_map(sure)[F.concat_ws("/", "kind", "votes")])
    classes = weighted.select("kind", "p", F.posexplode("shape")).groupBy("kind", "pos", "col").agg(F.sum("p").alias("yes"), F.count("*").alias("n"))
    return naive_bayes(classes.collect())


def naive_bayes(classes: list[Row]) -> dict[str, float]:
    totals: dict[tuple[str, int], tuple[float, float]] = {}
    for r in classes:
        yes, no = totals.get((r["kind"], r["pos"]), (0.0, 0.0))
        totals[r["kind"], r["pos"]] = yes + r["yes"], no + r["n"] - r["yes"]
    weights = {}
    for r in classes:
        yes, no = totals[r["kind"], r["pos"]]
        weights[f"{r['kind']}/{r['pos']}/{r['col']}"] = math.log((r["yes"] + 0.5) / (yes + 1)) - math.log((r["n"] - r["yes"] + 0.5) / (no + 1))
        weights[f"{r['kind']}/prior"] = math.log((yes + 0.5) / (no + 0.5))
    return weights


def literal_map(values: dict[str, float]):
    return F.create_map(*[F.lit(x) for k, v in sorted(values.items()) for x in (k, float(v))])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """One row per document with its spans as `kind:start:end`, by kind, then start.

    Places count code points, the end is exclusive. A null text counts as
    empty; repeated rows each get their spans. Time grows in proportion to a
    text and its matches. Columns: doc_id, n_email, n_ip,
    n_card, n_phone (fixed patterns), base (their spans), spans (all), n_added.
    """
    judged = F.expr(f"transform(loose, x -> struct(x.kind as kind, x.at as at, x.till as till, {votes_and_shape()} as seen))")
    learned = F.expr(f"transform(concat(base, loose), x -> struct(x.kind as kind, {votes_and_shape()} as seen))")
    found = stored(
        find_spans(documents).select("doc_id", F.expr("transform(base, x -> struct(x.kind as kind, x.at as at, x.till as till))").alias("base"), judged.alias("loose"), learned.alias("learned")),
        "personal-data-spans",
    )
    weights = train(found.select(F.explode("learned").alias("s")).select("s.kind", "s.seen.votes", "s.seen.shape"))
    keys = "concat(array(x.kind || '/prior'), transform(x.seen.shape, (v, i) -> x.kind || '/' || i || '/' || v))"
    scored = f"aggregate({keys}, 0D, (a, k) -> a + coalesce(weights[k], 0D)) > 0"
    rows = found.withColumn("weights", literal_map(weights) if weights else F.expr("map('', 0D)"))
    rows = rows.withColumn("added", F.expr(f"transform(filter(loose, x -> {scored}), x -> struct(x.kind as kind, x.at as at, x.till as till))"))
    order = "case x.kind " + " ".join(f"when '{k}' then {i}" for i, k in enumerate([*KINDS, "secret"])) + " end"
    ordered = F.expr(f"transform(array_sort(transform(concat(base, added), x -> struct({order} as o, x.at as at, x.till as till, x.kind as kind))), x -> concat_ws(':', x.kind, x.at, x.till))")
    return rows.select(
        "doc_id",
        *[F.expr(f"cast(size(filter(base, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS],
        F.expr("transform(base, x -> concat_ws(':', x.kind, x.at, x.till))").alias("base"),
        ordered.alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )
