"""Quality rules for documents: repetition counts, and distance from how their language looks.

Counts of character classes and of common words are compared, as
distributions, with the average of the language's documents. Junk (shouting,
symbol soup, tables, word salad without function words) lies far from it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from servq.llm.store import stored, whole_text
from servq.session import small_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
# Shorter texts are too noisy to compare.
MIN_CHARS = 200
MIN_COMMON = 40
MAX_CHAR_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.4

# Runs of these characters are counted; what remains is the last class.
CHARACTER_CLASSES = ("[a-z]++", "[A-Z]++", "[0-9]++", "[.,;:!?'\\x22()-]++", "[\\x21-\\x7e]++")

# The most frequent function words of English, German, French and Spanish.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "on",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "des", "auf", "nicht",
    "le", "la", "les", "des", "et", "en", "un", "une", "que", "du", "pour", "dans",
    "el", "los", "las", "de", "y", "que", "por", "con", "para", "una", "se", "no",
)


def let(value: str, name: str, body: str) -> str:
    """SQL for `body` with `name` standing for `value`, which is computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def words(text: str) -> str:
    return f"array_remove(split({text}, r'[\\x20\\x09-\\x0D]+'), '')"


def repeated_words(words: str) -> str:
    """SQL for the number of words inside runs of five that occur twice or more in the text.

    Runs are compared by 64-bit hashes. Only texts that repeat one are sorted.
    """
    run = ", ".join(f"{words}[i + {k}]" for k in range(WINDOW))
    hashes = f"transform(sequence(0, size({words}) - {WINDOW}), i -> xxhash64({run}))"
    sorted_runs = "array_sort(transform(h, (x, i) -> struct(x as x, i as i)))"
    again = "filter(s, (r, i) -> (i > 0 and s[greatest(i - 1, 0)].x = r.x) or (i < size(s) - 1 and s[least(i + 1, size(s) - 1)].x = r.x))"
    places = f"array_sort(transform({let(sorted_runs, 's', again)}, r -> r.i))"
    following = f"concat(slice(p, 2, size(p)), array(p[size(p) - 1] + {WINDOW}))"
    covered = f"aggregate(zip_with(p, {following}, (a, b) -> least(b - a, {WINDOW})), 0, (a, b) -> a + b)"
    counted = f"case when size(array_distinct(h)) = size(h) then 0 else {let(places, 'p', covered)} end"
    return f"case when size({words}) < {WINDOW + 1} then 0 else {let(hashes, 'h', counted)} end"


def measures(documents: DataFrame) -> DataFrame:
    """doc_id, lang, the rule counts and both histograms of every whole text; null has no words."""
    common = sorted(set(COMMON_WORDS))
    listed = ", ".join(f"'{w}'" for w in common)
    lines = f"filter(split(text, '\\n'), x -> x rlike r'[^\\x20\\x09-\\x0D]')"
    rows = documents.select("doc_id", "lang", whole_text().alias("text")).withColumn("words", F.expr(words("text")))
    rows = rows.withColumn("bare", F.array_join("words", "")).withColumn("common", F.expr(f"filter(words, w -> w in ({listed}))"))
    classes, left = [], F.col("bare")
    for pattern in CHARACTER_CLASSES:
        rest = F.regexp_replace(left, pattern, "")
        classes.append((F.length(left) - F.length(rest)).cast("double"))
        left = rest
    classes.append(F.length(left).cast("double"))
    return rows.select(
        "doc_id",
        "lang",
        F.size("words").cast("long").alias("n_words"),
        F.length("bare").cast("long").alias("word_chars"),
        F.length(F.regexp_replace("bare", "[^#*$%&|<>]++", "")).cast("long").alias("n_symbols"),
        F.expr(let(lines, "l", "size(l) - size(array_distinct(l))")).cast("long").alias("n_dup_lines"),
        F.expr(repeated_words("words")).cast("long").alias("n_repeat_words"),
        F.array(*classes).alias("chars"),
        F.array(*[(F.size("common") - F.size(F.array_remove("common", w))).cast("double") for w in common], (F.size("words") - F.size("common")).cast("double")).alias("commons"),
    )


def with_base_rules(rows: DataFrame) -> DataFrame:
    return rows.withColumn("base_failed", F.expr(f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"))


def shares(column: str) -> Column:
    """A histogram scaled to the sum 1; one without counts stays 0."""
    total = f"greatest(aggregate({column}, 0D, (a, x) -> a + x), 1D)"
    return F.expr(let(total, "t", f"transform({column}, x -> x / t)"))


def language_references(rows: DataFrame) -> DataFrame:
    """The average histograms of each language's longer documents that pass the base rules."""
    good = rows.where(f"not base_failed and word_chars >= {MIN_CHARS}").select("lang", shares("chars").alias("chars"), shares("commons").alias("commons"))
    sizes = {"chars": len(CHARACTER_CLASSES) + 1, "commons": len(set(COMMON_WORDS)) + 1}
    means = [F.array(*[F.avg(F.col(c)[i]) for i in range(n)]).alias(f"usual_{c}") for c, n in sizes.items()]
    return good.groupBy(F.col("lang").alias("known_lang")).agg(*means)


def js_distance(p: str, q: str) -> str:
    """SQL for the Jensen-Shannon distance, 0 to 1, of two histograms with the sum 1."""
    part = "case when {0} > 0 then {0} * log2(2 * {0} / (x + y)) else 0D end"
    terms = f"zip_with({p}, {q}, (x, y) -> {part.format('x')} + {part.format('y')})"
    return f"sqrt(greatest(aggregate({terms}, 0D, (a, x) -> a + x) / 2, 0D))"


def judge(documents: DataFrame) -> DataFrame:
    """One row per document: rule counts, distances to its language, and whether it is kept.

    A null language is a language of its own. Distances are null for texts too
    short to compare and where no document gives a reference; null never
    rejects. Repeated rows are judged alike.
    """
    rows = with_base_rules(stored(measures(documents), "quality-measures"))
    usual = small_table(language_references(rows))
    rows = rows.join(usual, F.col("lang").eqNullSafe(F.col("known_lang")), "left")
    rows = rows.withColumn("chars", shares("chars")).withColumn("commons", shares("commons"))
    rows = rows.withColumn("char_distance", F.expr(f"case when word_chars >= {MIN_CHARS} then {js_distance('chars', 'usual_chars')} end"))
    rows = rows.withColumn("word_distance", F.expr(f"case when n_words >= {MIN_COMMON} then {js_distance('commons', 'usual_commons')} end"))
    far = F.expr(f"coalesce(char_distance > {MAX_CHAR_DISTANCE}, false) or coalesce(word_distance > {MAX_WORD_DISTANCE}, false)")
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~far).alias("kept"), "char_distance", "word_distance",
    )
