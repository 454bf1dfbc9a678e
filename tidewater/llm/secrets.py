"""Secrets in texts: fixed patterns, and random strings told apart by character models.

Everything runs as DataFrame expressions. Two first-order Markov models over printable
ASCII characters, one of random strings and one of ordinary identifiers, are compared by
the log-likelihood ratio of a candidate's character pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import read_table

#: Patterns by kind, the group whose length counts, and its least length.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
#: A candidate for the character models: a run of signs that keys are made of.
SHORTEST = 20
CANDIDATE = rf"[A-Za-z0-9+/_=-]{{{SHORTEST},}}"
IDENTIFIER = r"[A-Za-z][A-Za-z0-9_-]{5,}"
#: Printable ASCII characters, from "!" on.
FIRST, SIGNS = 33, 94
#: Sides of the dice that choose texts for training.
DICE = 1 << 30
SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def matches(text: Column, kind: str, rank: int, pattern: str, group: int = 0, least: int = 1) -> Column:
    """Spans of a pattern's matches whose ``group`` has at least ``least`` characters.

    Positions count code points. They follow from the lengths of the matches and of the
    pieces between them. Texts without a match are only searched once.
    """
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("counted"))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["size"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["counted"] >= least, F.concat(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(found, begin, step, lambda s: s["spans"])).otherwise(F.array().cast(SPAN))


def fixed_spans(text: Column) -> Column:
    """Spans of all fixed patterns, by start and then in the order of ``PATTERNS``."""
    return F.array_sort(F.concat(*(matches(text, kind, rank, *rule) for rank, (kind, rule) in enumerate(PATTERNS.items()))))


def keys_in(text: Column) -> Column:
    """The strings that the fixed patterns take for keys."""
    return F.concat(*(F.regexp_extract_all(text, F.lit(p), F.lit(group)) for p, group, _ in PATTERNS.values()))


def labelled_samples(docs: DataFrame, rows: int = 5000, chars: int = 4000, text_col: str = "text") -> DataFrame:
    """(value, random) rows to train on, from about ``rows`` different texts of each kind.

    Keys and hex strings found by the fixed patterns in the first ``chars`` characters are random;
    identifiers in texts without such a match are ordinary. Hashes choose the texts, and copies count once.
    So each task finds its part of the sample alone, and only the found strings move.
    """
    text = F.substring(docs[text_col], 1, chars)
    any_match = F.lit(False)
    for pattern, _, _ in PATTERNS.values():
        any_match = any_match | F.coalesce(text.rlike(pattern), F.lit(False))
    known = docs.where(docs[text_col].isNotNull()).select(any_match.alias("random"), F.xxhash64(text).alias("dice"), text.alias("text"))
    sizes = known.agg(*(F.approx_count_distinct(F.when(F.col("random") == kind, F.col("dice"))) for kind in (False, True))).first()
    shares = [int(min(1.0, rows / max(size, 1)) * DICE) for size in sizes]
    chosen = known.where(F.pmod("dice", F.lit(DICE)) < F.when(F.col("random"), shares[1]).otherwise(shares[0]))
    found = F.when(F.col("random"), F.filter(keys_in(F.col("text")), lambda v: F.length(v) >= 16)).otherwise(
        F.regexp_extract_all("text", F.lit(IDENTIFIER), F.lit(0)))
    once = chosen.select("random", "dice", found.alias("values")).groupBy("random", "dice").agg(F.first("values").alias("values"))
    return once.select(F.explode("values").alias("value"), "random")


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of all character pairs, random over ordinary.

    Index ``(a - FIRST) * SIGNS + (b - FIRST)`` holds the pair of codes a, b. One is added to
    the count of each pair, so an unseen pair stays finite; without samples all ratios are 0.
    The result has SIGNS x SIGNS values whatever the number of samples.
    """
    code = lambda c: F.ascii(c) - FIRST
    pairs = samples.where(F.length("value") > 1).select("random", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("value") - 1),
        lambda i: F.struct(code(F.substr("value", i, F.lit(1))).alias("a"), code(F.substr("value", i + 1, F.lit(1))).alias("b")))))
    inside = lambda c: F.col(c).between(0, SIGNS - 1)
    seen = pairs.select("random", "col.*").where(inside("a") & inside("b")).groupBy("a", "b").agg(
        F.count_if("random").alias("r"), F.count_if(~F.col("random")).alias("o"))
    every = samples.sparkSession.range(SIGNS * SIGNS).selectExpr(f"int(id div {SIGNS}) a", f"int(id % {SIGNS}) b")
    first = Window.partitionBy("a")
    filled = every.join(seen, ["a", "b"], "left").withColumns(
        {c: F.coalesce(F.col(c), F.lit(0)) + 1 for c in ("r", "o")})
    ratio = F.log(F.col("r") / F.sum("r").over(first)) - F.log(F.col("o") / F.sum("o").over(first))
    return [row.ratio for row in filled.select("a", "b", ratio.alias("ratio")).orderBy("a", "b").collect()]


def randomness(value: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a string of printable ASCII characters."""
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")
    code = lambda i: F.ascii(F.substr(value, i, F.lit(1))) - FIRST
    return F.aggregate(F.sequence(F.lit(2), F.length(value)), F.lit(0.0),
                       lambda total, i: total + F.get(table, code(i - 1) * SIGNS + code(i)))


def uncovered(span: Column, fixed: Column) -> Column:
    """The parts of ``span`` outside all spans in ``fixed``, which are in order, if long enough for a candidate."""
    def part(start: Column, end: Column) -> Column:
        found = F.struct(start.alias("start"), span["rank"].alias("rank"), span["kind"].alias("kind"), end.alias("end"))
        return F.when(end - start >= SHORTEST, F.array(found)).otherwise(F.array().cast(SPAN))

    def step(state: Column, f: Column) -> Column:
        return F.struct(F.greatest(state["at"], F.least(f["end"], span["end"])).alias("at"),
                        F.concat(state["parts"], part(state["at"], F.least(f["start"], span["end"]))).alias("parts"))

    begin = F.struct(span["start"].alias("at"), F.array().cast(SPAN).alias("parts"))
    return F.aggregate(fixed, begin, step, lambda state: F.concat(state["parts"], part(state["at"], span["end"])))


def random_spans(text: Column, fixed: Column, ratios: list[float], least: float) -> Column:
    """Candidates with a ratio of at least ``least``, without what spans in ``fixed`` cover."""
    spans = F.flatten(F.transform(matches(text, "random", len(PATTERNS), CANDIDATE), lambda s: uncovered(s, fixed)))
    value = lambda s: F.substr(text, s["start"] + 1, s["end"] - s["start"])
    return F.filter(spans, lambda s: randomness(value(s), ratios) >= least)


def find_secrets(docs: DataFrame, ratios: list[float] | None = None, least: float = 12.0,
                 text_col: str = "text") -> DataFrame:
    """``docs`` with ``fixed_spans`` and ``secret_spans`` (both (start, rank, kind, end)).

    ``secret_spans`` adds the random strings to the fixed ones. ``ratios`` come from
    ``train``; without them the models are trained on samples of ``docs``. Null and empty
    texts have no spans; repeated rows are each searched; an empty table stays empty. Columns
    of ``docs`` with the names of the two results are replaced.
    """
    ratios = ratios if ratios is not None else train(labelled_samples(docs, text_col=text_col))
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.withColumn("fixed_spans", fixed_spans(text)).withColumn(
        "secret_spans", F.array_sort(F.concat("fixed_spans", random_spans(text, F.col("fixed_spans"), ratios, least))))


def redact(docs: DataFrame, mark: str = "[secret]", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; null texts stay null."""
    text = F.col("text")

    def step(state: Column, s: Column) -> Column:
        between = F.substr(text, state["at"] + 1, s["start"] - state["at"])
        return F.when(s["start"] >= state["at"], F.struct(s["end"].alias("at"), F.concat(state["done"], between, F.lit(mark)).alias("done"))
                      ).otherwise(F.struct(F.greatest(state["at"], s["end"]).alias("at"), state["done"].alias("done")))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    clean = F.aggregate("secret_spans", begin, step, lambda s: F.concat(s["done"], F.substr(text, s["at"] + 1, F.length(text))))
    found = find_secrets(docs.select(F.struct(*docs.columns).alias("row"), docs[text_col].alias("text")), **options)
    new = F.when(F.size("secret_spans") > 0, clean).otherwise(text)
    return found.select(*((new if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def written(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    count = lambda kind: F.size(F.filter("fixed_spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(docs).select(
        "doc_id", *(count(kind).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(written(F.col("fixed_spans")), 256).alias("base_sha256"), written(F.col("secret_spans")).alias("spans"))
