"""Finding credentials in text: known shapes, and strings too random to be words.

Known shapes are three patterns.  For the rest, every long run of key characters is a
candidate: a window slides over it and the Shannon entropy of the window's characters
is kept up to date from the counts of the character that leaves and the one that
enters.  A candidate is reported when its highest entropy passes the threshold of its
character class, unless the allow-list knows it as harmless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.corpus import let, read_corpus, text_of

#: Kind, pattern, group whose length counts, least length.  In order of report.
SHAPES = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+(?<=[0-9a-f]{16})", 0, 16),
)

#: Runs of key characters that hold a letter and a digit, or letters of both cases.
CANDIDATE = (r"(?<![A-Za-z0-9+/_-])(?=[0-9+/_-]*[A-Za-z])"
             r"(?=[A-Za-z+/_-]*[0-9]|[a-z+/_-]*[A-Z][A-Z+/_-]*[a-z]|[A-Z+/_-]*[a-z][a-z+/_-]*[A-Z])"
             r"[A-Za-z0-9+/_-]{20,}={0,2}")
WINDOW = 20

#: Character class, its pattern, and the entropy in bits that 20 random characters pass.
CLASSES = (
    ("hex", r"^[0-9a-fA-F]+$", 2.9),
    ("one_case", r"^([a-z0-9+/_=-]+|[A-Z0-9+/_=-]+)$", 3.5),
    ("mixed", r"", 3.7),
)

#: Letters cased like words: one case, a capital first, or such words run together.
CASED = r"(?:[A-Z]?[a-z]++(?:[A-Z][a-z]{3,}+)*+|[A-Z]++)"
#: Words that mark a made-up key, cased as words are; other casing is chance.
PLACEHOLDER = "(?:" + "|".join(
    form for word in ("example", "sample", "placeholder", "changeme", "your[_-]", "dummy", "xxxx", "test")
    for form in (word, word.capitalize(), word.upper())) + ")"
#: A whole path part that is a word, and not itself a placeholder.
PLAIN_PART = rf"(?<![A-Za-z0-9+])(?!{PLACEHOLDER}(?![A-Za-z0-9+])|(?i:your[_-])){CASED}(?![A-Za-z0-9+])"

#: Harmless strings of this look, besides placeholders: UUIDs, and words or paths with or
#: without a number at the end.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    rf"^[_/=-]*+({CASED}[_/=-]++)*+{CASED}?+[_/=-]*+[0-9]{{0,8}}$",
)


def _matches(text: Column, kind: int, pattern: str, group: int) -> Column:
    """(start, kind, end, value) of every match, in code points, end exclusive.

    The pieces between matches and the matches themselves alternate, so running sums
    of their lengths give the positions.
    """
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    values = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(group + 1))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def placed(m: Column) -> Column:
        gaps = F.split(text, pattern)
        spans = F.aggregate(
            F.arrays_zip(m.alias("m"), F.slice(gaps, 1, F.size(m)).alias("g"), values.alias("v")),
            F.struct(F.lit(0).alias("at"), none.alias("spans")),
            lambda a, x: F.struct(
                (a["at"] + F.length(x["g"]) + F.length(x["m"])).alias("at"),
                F.array_append(a["spans"], F.struct(
                    (a["at"] + F.length(x["g"])).alias("start"), F.lit(kind).alias("kind"),
                    (a["at"] + F.length(x["g"]) + F.length(x["m"])).alias("end"), x["v"].alias("value"))).alias("spans")),
            lambda a: a["spans"])
        return F.when(F.size(m) > 0, spans).otherwise(none)

    return let(found, placed)


def _plogp(count: Column) -> Column:
    return F.when(count > 0, count * F.log2(count)).otherwise(0.0)


def _count(window: Column, char: Column) -> Column:
    return F.length(window) - F.length(F.replace(window, char, F.lit("")))


def peak_entropy(value: Column, width: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits, of any ``width`` consecutive characters.

    With c the count of each character in the window, the entropy is
    log2(width) - sum(c * log2(c)) / width.  Moving on by one character changes two
    counts, so only their two terms are replaced.
    """
    head = F.substring(value, 1, width)
    start = F.aggregate(F.array_distinct(F.split(head, "")), F.lit(0.0),
                        lambda total, c: total + F.when(c == "", 0.0).otherwise(_plogp(_count(head, c))))

    def step(chars: Column, state: Column, i: Column) -> Column:
        middle = F.array_join(F.slice(chars, i + 1, width - 1), "")
        out = _count(middle, F.get(chars, i - 1))
        into = _count(middle, F.get(chars, i + width - 1))
        total = state["total"] - _plogp(out + 1) + _plogp(out) + _plogp(into + 1) - _plogp(into)
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    moves = F.when(F.length(value) > width, F.sequence(F.lit(1), F.length(value) - width)).otherwise(
        F.array().cast("array<int>"))
    # Characters are looked up in an array: finding one in a string means counting from its start.
    least = let(start, lambda s: let(F.split(value, ""), lambda chars: F.aggregate(
        moves, F.struct(s.alias("total"), s.alias("least")), lambda state, i: step(chars, state, i), lambda state: state["least"])))
    return F.log2(F.lit(float(width))) - least / width


def _random(value: Column) -> Column:
    threshold = F.lit(CLASSES[-1][2])
    for _, pattern, bits in reversed(CLASSES[:-1]):
        threshold = F.when(value.rlike(pattern), bits).otherwise(threshold)
    # Words such as "latest" hold a placeholder by chance and say nothing of a key beside them.
    harmless = F.regexp_replace(value, PLAIN_PART, "").rlike(PLACEHOLDER)
    for pattern in ALLOWED:
        harmless = harmless | value.rlike(pattern)
    return ~harmless & (peak_entropy(value) >= threshold)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per document: doc_id and ``found``, its secrets as (start, kind, end, value).

    Kinds are numbered in order: the known shapes, then ``entropy``.  Positions count
    code points, ends are exclusive.  NULL and empty texts have none; repeated rows are
    reported alike.
    """
    text = F.col("text")

    def shaped(index: int, pattern: str, group: int, least: int) -> Column:
        return F.filter(_matches(text, index, pattern, group), lambda m: F.length(m["value"]) >= least)

    kinds = [shaped(index, *shape) for index, (_, *shape) in enumerate(SHAPES)]
    entropy = F.filter(_matches(text, len(SHAPES), CANDIDATE, 0), lambda m: _random(m["value"]))
    return docs.select("doc_id", text_of().alias("text")).select(
        "doc_id", F.array_sort(F.concat(*kinds, entropy)).alias("found"))


def spans_text(found: Column) -> Column:
    """``kind:start:end`` of each find, joined by commas."""
    names = F.array(*(F.lit(kind) for kind, *_ in SHAPES), F.lit("entropy"))
    return F.array_join(F.transform(found, lambda m: F.concat_ws(
        ":", F.get(names, m["kind"]), m["start"].cast("string"), m["end"].cast("string"))), ",")


def run_find_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of the documents table: counts and spans, without the secrets themselves."""
    def of_kind(index: int) -> Column:
        return F.size(F.filter("found", lambda m: m["kind"] == index)).cast("long")

    base = F.filter("found", lambda m: m["kind"] < len(SHAPES))
    return find_secrets(read_corpus(spark, source_dir)).select(
        "doc_id", *(of_kind(i).alias(f"n_{kind}") for i, (kind, *_) in enumerate(SHAPES)),
        F.sha2(spans_text(base).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("found")).alias("spans"))
