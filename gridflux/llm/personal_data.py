"""Personal data in texts: patterns of known kinds, and identifiers found through the words before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridflux.llm.store import Scratch

#: What each kind of span looks like. Possessive quantifiers and looking behind keep matching linear in the text.
KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A word with a digit or an @ in it: every span of the kinds above begins in one, and those with digits may be identifiers of a kind not listed.
CANDIDATE = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
#: Different identifiers that a context must precede, and their least share where ordinary words follow it too.
SUPPORT, CONFIDENCE = 5, 0.8


def find_personal_data(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every text, one row per input row.

    Returns the id, the counts `n_email`, `n_ip`, `n_card` and `n_phone`,
    `base_sha256` (of those spans' list) and `spans`, a list of kind:start:end by
    start and then kind, comma-joined, in code points with the end exclusive. A
    match counts only if an address's parts are at most 255, a card has 12 to 19
    digits with a valid check digit, and a phone number 9 to 15 digits. A null or
    empty text has no spans. Rows repeating an id are reported one by one.

    Further identifiers (kind `identifier`) are bootstrapped from their context.
    The spans above are the first known ones. A word that precedes at least
    SUPPORT different known identifiers becomes a pattern, unless ordinary words
    follow it too often: known identifiers must be at least CONFIDENCE of both
    together. Words with digits that are not known yet count neither way. Those
    after a pattern become known and score the contexts again, until no further
    pattern appears.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    text = F.coalesce(text_column, F.lit(""))
    found = F.flatten(F.array(*[_matches(text, k, kind, rx) for k, (kind, rx) in enumerate([*KINDS.items(), ("identifier", CANDIDATE)])]))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), found.alias("found"))
    so_far = Window.partitionBy("row", "rank").orderBy("turn")
    rows = rows.select("row", "id", F.explode_outer("found").alias("m")).select("row", "id", "m.*")
    rows = rows.withColumn("end", F.sum(F.col("gap") + F.length("match")).over(so_far)).withColumn("start", F.col("end") - F.length("match"))
    rows = scratch.save(rows.where(F.col("rank").isNull() | (F.col("turn") == 0) | _holds()).drop("gap"), "matches")
    followed = lambda words: F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0)))
    words = docs.select(F.explode(followed(F.array_remove(F.split(text, r"\s+"), ""))).alias("context"))
    new = _bootstrap(_seeded(rows), words, scratch)
    rows = rows.where("kind is null or kind <> 'identifier' or turn = 0").withColumn("good", F.coalesce(_holds() & (F.col("kind") != "identifier"), F.lit(False)))
    span = F.struct("start", "rank", "kind", "end")
    per_row = rows.groupBy("row").agg(
        F.first("id").alias("id"), F.sort_array(F.collect_list(F.when(F.col("good"), span))).alias("base"))
    per_row = per_row.join(new.groupBy("row").agg(F.collect_list(span).alias("new")), "row", "left")
    free = F.filter(F.coalesce("new", F.array().cast(per_row.schema["base"].dataType)),
                    lambda n: ~F.exists("base", lambda b: (b.start < n.end) & (n.start < b.end)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")
    return per_row.select(F.col("id").alias(id_column), *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"),
                          listed(F.sort_array(F.concat("base", free))).alias("spans"))


def _matches(text: Column, rank: int, kind: str, pattern: str) -> Column:
    """Every match with its place in the row and the text between it and the match before."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("gap"))
    pairs = F.filter(pairs, lambda p: p["match"].isNotNull())

    def context(gap: Column) -> Column:
        """The last word before a candidate, at any distance; none if it has a digit."""
        word = F.substring_index(F.rtrim(F.translate(gap, "\t\n\x0b\f\r", " " * 5)), " ", -1)
        return F.when(word.rlike("[0-9]"), "").otherwise(word) if kind == "identifier" else F.lit("")

    return F.transform(pairs, lambda p, turn: F.struct(
        F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), turn.alias("turn"), p["match"].alias("match"),
        F.length(p["gap"]).alias("gap"), context(p["gap"]).alias("context")))


def _holds() -> Column:
    """Whether a match meets its kind's condition."""
    digits = F.regexp_replace("match", "[^0-9]", "")
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    doubled = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda k: F.substring(F.reverse(digits), k, F.lit(1)).cast("int") * F.when(k % 2 == 0, 2).otherwise(1))
    check = F.aggregate(doubled, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0))
    return (F.when(F.col("kind") == "ip", F.col("match").rlike(rf"^{part}(\.{part}){{3}}$"))
            .when(F.col("kind") == "card", F.when(F.length(digits).between(12, 19), check % 10 == 0).otherwise(False))
            .when(F.col("kind") == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _seeded(rows: DataFrame) -> DataFrame:
    """The candidates, each with the verified span that begins in it as its `seed`."""
    is_candidate = F.col("kind") == "identifier"
    in_row = Window.partitionBy("row").orderBy("start", F.when(is_candidate, 0).otherwise(1))
    word = F.last(F.when(is_candidate, F.col("start")), ignorenulls=True).over(in_row)
    rows = rows.where(F.col("match").isNotNull() & _holds()).withColumn("word", word)
    seed = F.max(F.when(~is_candidate, F.col("match"))).over(Window.partitionBy("row", "word"))
    return rows.withColumn("seed", seed).where(is_candidate).drop("word")


def _bootstrap(candidates: DataFrame, words: DataFrame, scratch: Scratch) -> DataFrame:
    """Candidates that stand after a pattern, in the columns of the matches."""
    candidates = candidates.where("context <> ''").withColumn("name", F.coalesce("seed", "match"))
    often = candidates.groupBy("context").agg(F.count_distinct("name").alias("names"), F.count("*").alias("n")).where(F.col("names") >= SUPPORT)
    uses = words.groupBy("context").agg(F.count("*").alias("uses")).join(often, "context")
    uses = scratch.save(uses.select("context", (F.col("uses") - F.col("n")).alias("ordinary")), "contexts")
    candidates = scratch.save(candidates.join(uses, "context"), "candidates")
    known, before, turn = candidates.where("seed is not null").select("name").distinct(), 0, 0
    while True:
        scores = candidates.join(known, "name", "left_semi").groupBy("context", "ordinary").agg(
            F.count("*").alias("hits"), F.count_distinct("name").alias("names"))
        sure = F.col("hits") >= CONFIDENCE * (F.col("hits") + F.col("ordinary"))
        patterns = scratch.save(scores.where((F.col("names") >= SUPPORT) & sure).select("context"), f"patterns-{turn}")
        found = candidates.join(patterns, "context", "left_semi")
        now = patterns.count()
        if now == before:  # known identifiers only grow in number, and so do patterns
            return found.where(F.col("seed").isNull() & F.col("match").rlike("[0-9]"))
        known = candidates.where("seed is not null").select("name").union(found.where(F.col("match").rlike("[0-9]")).select("name")).distinct()
        before, turn = now, turn + 1
