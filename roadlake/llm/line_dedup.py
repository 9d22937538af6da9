"""Removal of lines that repeat, word for word or nearly, anywhere in the corpus.

1. Lines are reduced to codes of their words. Copies become one line.
2. A line is listed under runs of three words: those with the most long words, which are rarer, and of these the
   first by hash. Two alike lines have runs in common, and so some of these. Short lines are listed under all their runs.
3. In each list, a line is compared with the one before it and with the first. Most families of near copies hang together
   through these pairs, at a cost that grows with the length of the list only.
4. Where a list still holds lines of different groups, all pairs between the groups are compared.
5. A long list of this kind comes from a passage that many different lines quote. Its lines are listed anew, under so many
   of their rarest runs that edits cannot change all of them. Only those that consist of common runs to a large part are
   compared in the long list itself. So no two alike lines of a list are missed.

Each edit changes two bits at most of a line's 256 parity bits, which tells nearly all pairs that met by chance. The others
are verified by edit similarity over words. SimHashes only bring alike lines of a list next to each other.
Of each connected group, the first line in order of document and place stays. All of it is column expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlake.operators.linking import connected_components
from roadlake.session import run_dir

LEAST_WORDS = 5
# Lines of up to so many words are short.
SHORT_WORDS = 11
# Runs that a longer line is listed under.
RUNS = 6
# Lines of a list that are compared with each other in one piece of work.
CHUNK = 1_000
# A run that more lines of long lists have is common.
COMMON = 32
# Copies of a line from which it is reduced to one before it is listed.
MANY_COPIES = 1_000
# Numbers of 64 bits that hold a line's parity bits.
PARITIES = 4
# A SimHash has 48 bits. They are counted six at a time in numbers of 10 bits, so longer lines have none.
_STEPS, _WIDTH, _LANES = 8, 10, sum(1 << place for place in range(0, 60, 10))
_MOST_WORDS = (1 << _WIDTH) - 1
# Word codes are code points below those of surrogates, less this, to fit 16 bits with a sign.
_CODES = 0xD800
_MIDDLE = _CODES // 2
# Words of up to four letters have the codes below this.
_SHORT_CODES = 0x2000
_BROADCAST_ROWS = 1_000_000
# Rows of lines to take out are wider than keys.
_BROADCAST_PLACES = 200_000


def simhash_sums(word_hash: Column, words: Column) -> list[Column]:
    """Aggregates that count how many of a line's ``words`` have each bit set."""
    counted = F.when(words <= _MOST_WORDS, word_hash)
    return [F.sum(F.shiftrightunsigned(counted, step).bitwiseAND(F.lit(_LANES))).alias(f"bits_{step}") for step in range(_STEPS)]


def simhash(words: Column) -> Column:
    """The bits that more than half of the ``words`` have set, from the columns of ``simhash_sums``."""
    top = _LANES << (_WIDTH - 1)
    # Added to a count, this carries into the top bit of its number if the count is more than half.
    lift = (F.lit((1 << (_WIDTH - 1)) - 1).cast("long") - F.floor(words / 2)) * F.lit(_LANES)
    most = [F.shiftleft(F.shiftrightunsigned((F.col(f"bits_{step}") + lift).bitwiseAND(F.lit(top)), _WIDTH - 1), step) for step in range(_STEPS)]
    return reduce(Column.bitwiseOR, most)


def parity_sums(word_hash: Column) -> list[Column]:
    """Aggregates that give each word one of 256 bits, set where an odd number of the line's words have it."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), word_hash.bitwiseAND(F.lit(63)).cast("int"))
    number = F.pmod(F.shiftright(word_hash, 6), F.lit(PARITIES))
    return [F.bit_xor(F.when(number == i, bit).otherwise(F.lit(0).cast("long"))).alias(f"odd_{i}") for i in range(PARITIES)]


def _edits(words: Column, percent: int) -> Column:
    """Edits between two alike lines, the longer of which has so many ``words``."""
    return F.floor(words * (100 - percent) / 100)


def _distinct_rows(docs: DataFrame, id_column: str, folder: str) -> DataFrame:
    """(id, row) of ``docs``, once for each id and text; ``id`` holds the id and a hash of the text."""
    # Rows travel as one column, so that no name of theirs can clash with one used here.
    rows = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64("text").alias("digest")).alias("id"), F.struct("*").alias("row"))
    rows.groupBy("id").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1").select("id").write.parquet(folder)
    repeats = docs.sparkSession.read.parquet(folder)
    if not (found := repeats.count()):
        return rows
    if found <= _BROADCAST_ROWS:
        repeats = F.broadcast(repeats)
    return rows.join(repeats, "id", "left_anti").unionByName(rows.join(repeats, "id", "left_semi").dropDuplicates(["id"]))


def _line_table(rows: DataFrame, least_words: int) -> DataFrame:
    """(id, place, key, codes) of each line of ``least_words`` or more words; ``codes`` has a number of 16 bits for each word."""
    # The letters a to z are named first, as most characters are among them.
    split = lambda line: F.regexp_extract_all(F.lower(line), F.lit(r"[a-z\p{L}\p{N}]+"), F.lit(0))
    # Spark would split all texts once more to see which of them explode to nothing, but for the outer form.
    words = rows.select("id", F.posexplode_outer(F.transform(F.split("row.text", "\n"), split)).alias("place", "w")).where(F.size("w") >= least_words)
    code = lambda w: (F.when(F.length(w) <= 4, F.pmod(F.xxhash64(w), F.lit(_SHORT_CODES)))
                      .otherwise(F.pmod(F.xxhash64(w), F.lit(_CODES - _SHORT_CODES)) + _SHORT_CODES) - _MIDDLE).cast("smallint")
    return words.select("id", "place", F.xxhash64("w").alias("key"), F.transform("w", code).alias("codes"))


def _all_runs(codes: Column) -> Column:
    """All different runs of three words of a line, those with the most long words first."""

    def run(word: Column, place: Column) -> Column:
        words = [word, F.get(codes, place + 1), F.get(codes, place + 2)]
        short = reduce(Column.__add__, [(w < _SHORT_CODES - _MIDDLE).cast("long") for w in words])
        # Arrays that cannot hold null are sorted as plain numbers, which is much faster.
        return F.coalesce(F.shiftleft(short, 61).bitwiseOR(F.shiftrightunsigned(F.xxhash64(*words), 3)), F.lit(0).cast("long"))

    return F.sort_array(F.array_distinct(F.transform(F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 2, F.lit(0))), run)))


def _runs(codes: Column) -> Column:
    """The runs of three words that a line is listed under."""
    n, runs = F.size(codes), _all_runs(codes)
    # In a line of five words, all runs hold the middle one.
    around = F.xxhash64(*[F.get(codes, F.lit(place)) for place in (0, 1, 3, 4)])
    return F.when(n == 5, F.array_append(runs, around)).when(n <= SHORT_WORDS, runs).otherwise(F.slice(runs, 1, RUNS))


def _few(keys: DataFrame) -> DataFrame:
    """``keys``, which are read from a folder, sent to every executor while they are few."""
    return F.broadcast(keys) if keys.count() <= _BROADCAST_ROWS else keys


def _lists(table: DataFrame, folder: str) -> DataFrame:
    """(block, key, words) of lines that share a run with a different line."""
    spark = table.sparkSession
    table.groupBy("key").count().where(F.col("count") >= MANY_COPIES).select("key").write.parquet(f"{folder}-copied")
    copied = _few(spark.read.parquet(f"{folder}-copied"))
    listed = lambda lines: lines.select(F.explode_outer(_runs(F.col("codes"))).alias("block"), "key", F.size("codes").alias("words"))
    listed = listed(table.join(copied, "key", "left_anti")).unionByName(listed(table.join(copied, "key", "left_semi")).distinct())
    of = Window.partitionBy("block").orderBy("key")
    whole = of.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = listed.select("*", F.lag("key").over(of).alias("before"), F.first("key").over(whole).alias("low"), F.last("key").over(whole).alias("high"))
    marked.where("low != high and (before is null or before != key)").select("block", "key", "words").write.parquet(f"{folder}-lists")
    return spark.read.parquet(f"{folder}-lists")


def _sketched(lists: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """``lists`` with the SimHash ``sim`` of each line and its parity bits ``odd``."""
    words = lines.select("key", F.size("codes").alias("n"), F.explode("codes").alias("word")).withColumn("word", F.xxhash64("word"))
    sums = words.groupBy("key", "n").agg(*simhash_sums(F.col("word"), F.col("n")), *parity_sums(F.col("word")))
    sketches = sums.select("key", simhash(F.col("n")).alias("sim"), F.struct(*[f"odd_{i}" for i in range(PARITIES)]).alias("odd"))
    lists.join(sketches, "key").write.parquet(f"{folder}-sketched")
    return lists.sparkSession.read.parquet(f"{folder}-sketched")


def _may_be_alike(a: Column, b: Column, percent: int) -> Column:
    """Whether two different lines may be alike by their lengths and parity bits; true of all that are."""
    edits = _edits(F.greatest(a["words"], b["words"]), percent)
    changed = reduce(Column.__add__, [F.bit_count(a["odd"][f"odd_{i}"].bitwiseXOR(b["odd"][f"odd_{i}"])) for i in range(PARITIES)])
    return (a["key"] != b["key"]) & (F.abs(a["words"] - b["words"]) <= edits) & (changed <= 2 * edits)


def _pairs(met: DataFrame, percent: int) -> DataFrame:
    """(src, dst) of those pairs of lines ``a`` and ``b`` that may be alike."""
    a, b = F.col("a"), F.col("b")
    may = _may_be_alike(a, b, percent)
    if "block" in met.columns:  # lines that share several lists count in one of them
        may &= (F.col("block") == F.array_min(F.array_intersect(a["blocks"], b["blocks"]))) & _share_words(a["codes"], b["codes"], percent)
    return met.where(may).select(F.least(a["key"], b["key"]).alias("src"), F.greatest(a["key"], b["key"]).alias("dst")).distinct()


def _beside(lists: DataFrame) -> DataFrame:
    """Each line of a list with the one before it and with the first."""
    of = Window.partitionBy("block").orderBy("words", "sim", "key")
    own = lists.select("block", "words", "sim", "key", F.struct("key", "words", "odd").alias("a"))
    return own.select("a", F.array(F.lag("a").over(of), F.first("a").over(of)).alias("others")).select("a", F.explode("others").alias("b"))


def _mixed(lists: DataFrame, groups: DataFrame, folder: str) -> DataFrame:
    """(block, group, line, place, first, last, lines) of lists that hold lines of different groups, in order of these.

    ``first`` and ``last`` are the places where the line's group begins and ends.
    """
    grouped = lists.join(groups.withColumnRenamed("id", "key"), "key", "left").withColumn("group", F.coalesce("component", "key"))
    by_group = Window.partitionBy("block").orderBy("group")
    whole = by_group.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    placed = grouped.select(
        "block", "group", F.struct("key", "words", "odd").alias("line"), F.row_number().over(by_group).alias("place"), F.rank().over(by_group).alias("first"),
        F.count(F.lit(1)).over(by_group.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("last"), F.count(F.lit(1)).over(whole).alias("lines"),
    )
    placed.where("first > 1 or last < lines").write.parquet(folder)
    return lists.sparkSession.read.parquet(folder)


def _between_groups(mixed: DataFrame, lines: DataFrame) -> DataFrame:
    """(block, a, b): all pairs of lines that share a list but no group. Long lists are compared chunk by chunk, in many tasks.

    Each line comes with its codes and the ``blocks`` of all its lists.
    """
    listed = mixed.groupBy(F.col("line.key").alias("key")).agg(F.collect_set("block").alias("blocks")).join(lines, "key")
    mixed = mixed.withColumn("key", F.col("line.key")).join(listed, "key")
    mixed = mixed.withColumn("line", F.col("line").withField("codes", F.col("codes")).withField("blocks", F.col("blocks")))
    chunk = lambda place: F.floor((place - 1) / CHUNK).cast("int")
    own, group = chunk(F.col("place")), F.col("group")
    # Lines are in order of their groups, so those of higher groups begin after the last of a line's own.
    after = F.sequence(chunk(F.col("last") + 1), chunk(F.col("lines")))
    before = F.sequence(F.lit(0), chunk(F.col("first") - 1))
    lower = mixed.where("last < lines").select("block", own.alias("i"), F.explode(after).alias("j"), group.alias("low"), F.col("line").alias("a"))
    upper = mixed.where("first > 1").select("block", F.explode(before).alias("i"), own.alias("j"), group.alias("high"), F.col("line").alias("b"))
    return lower.join(upper, ["block", "i", "j"]).where("low < high").select("block", "a", "b")


def _changed_runs(words: Column, percent: int) -> Column:
    """Runs of a line of so many ``words`` that an alike line may lack.

    An edit takes away three at most, and one that adds a word two. So a longer partner, which may have more edits, takes
    away two more than one of the same length at most, unless more than a third of the words may differ.
    """
    return 3 * _edits(words, percent) + 2 if percent >= 67 else 3 * F.floor(words * (100 - percent) / percent)


def _listed_anew(mixed: DataFrame, groups: DataFrame, lines: DataFrame, percent: int, folder: str) -> DataFrame:
    """Lists in which all alike lines of long lists meet, like those of ``_mixed``.

    Let edits change up to n runs of a line. Then two alike lines, one of which has more than n runs that are not common,
    share one of these. The rarest that they share is among the n + 1 rarest of both, as no more than n that are rarer can
    be missing from the other. So lines are listed under these. Two lines with fewer meet in the long lists.
    """
    spark = mixed.sparkSession
    long = mixed.where(F.col("lines") > COMMON)
    long.select("line.*").distinct().write.parquet(f"{folder}-quoting")
    quoting = spark.read.parquet(f"{folder}-quoting")
    runs = lines.join(_few(quoting.select("key")), "key", "left_semi").select("key", F.size("codes").alias("words"), _all_runs(F.col("codes")).alias("runs"))
    runs = runs.select("key", "words", F.size("runs").alias("all"), F.explode("runs").alias("block"))
    # Runs that no other line has are the rarest. They are counted as what is left of all.
    shared = runs.withColumn("lines", F.count(F.lit(1)).over(Window.partitionBy("block"))).where("lines > 1")
    rare = F.when(F.col("lines") <= COMMON, F.struct("lines", "block"))
    ranked = shared.groupBy("key", "words", "all").agg(F.count(F.lit(1)).alias("shared"), F.sort_array(F.collect_list(rare)).alias("rare"))
    needed = _changed_runs(F.col("words"), percent) + 1 - (F.col("all") - F.col("shared"))
    ranked.select("key", needed.cast("int").alias("needed"), "rare").write.parquet(f"{folder}-ranked")
    ranked = spark.read.parquet(f"{folder}-ranked")
    anew = ranked.where("needed > 0").select("key", F.explode(F.slice("rare.block", F.lit(1), F.col("needed"))).alias("block")).join(quoting, "key")
    # Hashed once more, these lists differ from those that lines were listed in at first.
    anew = anew.withColumn("block", F.xxhash64("block"))
    told = ranked.where(F.size("rare") >= F.col("needed")).select("key")
    again = anew.select("block", "key", "words", "odd").unionByName(long.select("block", "line.*").join(told, "key", "left_anti"))
    return _mixed(again, groups, f"{folder}-mixed")


def _share_words(a: Column, b: Column, percent: int) -> Column:
    """Whether lines of codes ``a`` and ``b`` lack no more of each other's words than edits can take away; an edit takes away one at most."""
    edits = _edits(F.greatest(F.size(a), F.size(b)), percent)
    return (F.size(F.array_except(a, b)) <= edits) & (F.size(F.array_except(b, a)) <= edits)


def _alike(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """Those of (src, dst) whose lines have an edit similarity of at least ``percent`` of 100."""
    side = lambda end, name: lines.select(F.col("key").alias(end), F.col("codes").alias(name))
    both = pairs.join(side("src", "a"), "src").join(side("dst", "b"), "dst")
    # This spares most pairs that met by chance the rest.
    both = both.where(_share_words(F.col("a"), F.col("b"), percent))
    edits = _edits(F.greatest(F.size("a"), F.size("b")), percent).cast("int")
    # One character for each word.
    text = lambda side: F.decode(F.unhex(F.array_join(F.transform(side, lambda c: F.lpad(F.hex(c.cast("int") + _MIDDLE), 4, "0")), "")), "UTF-16BE")
    texts = both.select("src", "dst", text("a").alias("a"), text("b").alias("b"), edits.alias("edits"))
    return texts.where("levenshtein(a, b, edits) >= 0").select("src", "dst")


def _groups(table: DataFrame, percent: int, folder: str) -> DataFrame:
    """(id, component) of distinct lines, by ``key``, that are linked with others."""
    spark = table.sparkSession
    lists = _lists(table, folder)
    lists.select("key").distinct().write.parquet(f"{folder}-met")
    met = table.select("key", "codes").join(_few(spark.read.parquet(f"{folder}-met")), "key", "left_semi")
    met.groupBy("key").agg(F.min("codes").alias("codes")).write.parquet(f"{folder}-lines")
    lines = spark.read.parquet(f"{folder}-lines")
    lists = _sketched(lists, lines, folder)
    groups = connected_components(_alike(_pairs(_beside(lists), percent), lines, percent))
    mixed = _mixed(lists, groups, f"{folder}-mixed")
    anew = _listed_anew(mixed, groups, lines, percent, f"{folder}-anew")
    met = _between_groups(mixed.where(F.col("lines") <= COMMON).unionByName(anew), lines)
    _alike(_pairs(met, percent), lines, percent).write.parquet(f"{folder}-links")
    links = spark.read.parquet(f"{folder}-links")
    if links.isEmpty():
        return groups
    return connected_components(links.unionByName(groups.select(F.col("id").alias("src"), F.col("component").alias("dst"))))


def dedup_lines(
    docs: DataFrame, percent: int = 80, least_words: int = LEAST_WORDS, keep_emptied: bool = True, id_column: str = "doc_id"
) -> DataFrame:
    """``docs``, with all its columns, with repeated lines taken out of ``text``.

    Lines are parted by line feeds. Words are runs of letters and digits, lower-cased, and two
    lines are alike if at most ``100 - percent`` of 100 words differ between them. Lines of fewer
    than ``least_words`` words, blank ones too, always stay. A null text stays null. A text that
    loses every line is empty then, or its row goes if ``keep_emptied`` is false.
    Of rows that repeat both id and text, one stays.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "lines")
    rows = _distinct_rows(docs, id_column, f"{folder}-repeats")
    _line_table(rows, least_words).write.parquet(folder)
    table = spark.read.parquet(folder)
    groups = _groups(table, percent, folder).withColumnRenamed("id", "key")
    grouped = table.select("id", "place", "key").join(groups, "key", "left").select("id", "place", F.coalesce("component", "key").alias("group"))
    first = grouped.groupBy("group").agg(F.min(F.struct("id", "place")).alias("first"), F.count(F.lit(1)).alias("lines")).where("lines > 1")
    repeated = grouped.join(first, "group").where(F.struct("id", "place") != F.col("first"))
    repeated.groupBy("id").agg(F.collect_set("place").alias("gone")).write.parquet(f"{folder}-gone")
    gone = spark.read.parquet(f"{folder}-gone")
    if gone.count() <= _BROADCAST_PLACES:  # else texts are shuffled to their lists
        gone = F.broadcast(gone)
    rows = rows.join(gone, "id", "left")
    lines = F.split("row.text", "\n")
    if not keep_emptied:
        rows = rows.where(F.col("gone").isNull() | (F.size("gone") < F.size(lines)))
    kept = F.array_join(F.filter(lines, lambda line, place: ~F.array_contains("gone", place)), "\n")
    text = F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept)
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")
