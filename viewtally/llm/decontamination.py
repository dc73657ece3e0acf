"""Finding benchmark questions in documents, also with other numbers and names.

Numbers, units and names become slots: placeholders in the template that the
windows are hashed from. A document leaks a question if it holds most windows
of the question's template, and if the slots agree: one name or number of the
question stands for the same one wherever it occurs, and different names for
different ones. A changed name that occurs once proves nothing; it counts as a
word that the document doesn't have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import write_once
from .rows import ROW_KEY, drop_rows, if_few, read_table, row_key, text_of

WINDOW = 5
MIN_SHARE = 0.8

# Question windows are broadcast up to this number, about 100 MB.
BROADCAST_WINDOWS = 1_000_000

# Private characters mark the slots: names, numbers and units. A fourth one stands for the separators in a number.
_NAME, _NUMBER, _UNIT, _POINT = "\ue000", "\ue001", "\ue002", "\ue003"

# Words that are no names though they begin sentences.
_COMMON = """
a about after all also although an and another any are as assume at based because before both but by calculate can compute
consider could determine did do does during each either estimate evaluate every explain find first five for four from give
given had has have he her here his how i if in is it its last let list many more most my name next no not now of on once one
only or other our out over she should since so some solve suppose ten than that the their then there these they this those
three to today tomorrow two under until up was we were what when where whether which while who whom whose why will with would
yesterday you your
aber alle als am auf aus bei das dass dem den der des die dies diese dieser durch ein eine einem einen einer er es gib ihr im
in ist jede jeder man mit nach nun sie sind so um und von vor wann warum was welche welcher welches wenn wer wie wir wo zu zum
apres au aux avec ce ces cette chaque combien comment dans de des donc du elle elles en est et il ils je la le les leur lorsque
mais nous on ou par pour pourquoi quand que quel quelle quelles quels qui sa sans ses si son sur un une vous
al como con cual cuando cuanto de del desde donde el ella ellos en entre es esta este hay las lo los para pero por porque que
quien se si sin sobre su sus un una y
""".split()


def _any_capitalised(words: list[str]) -> str:
    """A pattern of the words with a capital first letter, by letter."""
    by_letter: dict[str, list[str]] = {}
    for word in sorted(set(words)):
        by_letter.setdefault(word[0].upper(), []).append(word[1:])
    return "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in by_letter.items())


# German words before which only nouns stand, which are capitalised too.
_BEFORE_NOUNS = """
der die das dem den des ein eine einem einen einer eines kein keine keinem keinen keiner im zum zur beim vom ins
mein meine meinem meinen meiner dein deine deinem deinen deiner sein seine seinem seinen seiner ihr ihre ihrem ihren ihrer
""".split()

# A capitalised word that isn't common, wherever it stands, but for German nouns.
_NAMES = rf"(?=\p{{Lu}})(?<![\p{{L}}\p{{N}}])(?<!(?i:\b(?:{'|'.join(_BEFORE_NOUNS)}))\s)(?!(?:{_any_capitalised(_COMMON)})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}+"
# Separators within a number. Lists of numbers are one slot too, with spaces or without.
_IN_NUMBER = r"(?<=[0-9])(?:\.|,\s*)(?=[0-9])"
_UNITS = r"kilometers|kilograms|minutes|seconds|dollars|percent|meters|euros|grams|hours|miles|days|km|kg|cm|mm|ml|mph|lb|m|g|l|h|s"
_VALUE = f"[\\p{{L}}\\p{{N}}{_POINT}]+"
_SEPARATORS = f"[^\\p{{L}}\\p{{N}}{_NAME}-{_POINT}]+"


def _marked(text: Column) -> Column:
    """Lower-case text with a mark before each slot's value."""
    text = F.lower(F.regexp_replace(text, _NAMES, f"{_NAME}$0"))
    text = F.regexp_replace(text, _IN_NUMBER, _POINT)
    text = F.regexp_replace(text, f"[0-9][0-9{_POINT}]*", f"{_NUMBER}$0")
    return F.regexp_replace(text, f"({_NUMBER}[0-9{_POINT}]+)\\s*({_UNITS})(?![\\p{{L}}\\p{{N}}])", f"$1 {_UNIT}$2")


def _words(marked: Column) -> Column:
    return F.array_remove(F.split(marked, _SEPARATORS), "")


def _template(marked: Column) -> Column:
    """The text with bare marks in place of the slots."""
    return F.regexp_replace(marked, f"([{_NAME}-{_UNIT}]){_VALUE}", "$1")


def _numeric(marked: Column) -> Column:
    """The template with names as plain words, which is the same in any case."""
    return F.translate(F.regexp_replace(marked, f"([{_NUMBER}-{_UNIT}]){_VALUE}", "$1"), _NAME, "")


def _plain(word: Column) -> Column:
    """A word without its mark."""
    return F.translate(word, _NAME + _NUMBER + _UNIT, "")


def _following(words: Column, count: int) -> list[Column]:
    """The words and what stands one to ``count - 1`` places after each."""
    return [F.slice(words, k + 1, F.greatest(F.size(words), F.lit(1))) for k in range(count)]


def _windows(frame: DataFrame, text: Column, window: int, short: list[int], whole: bool = False) -> DataFrame:
    """Rows for each window of the text: its start and hash, beside the frame's
    columns. A window with names has two rows: with slots and with plain words
    for them, so that a copy in other case is found too. A text without words has none.

    Items shorter than a window have the lengths in ``short``. Too little of them
    is left beside the slots, so that within a text they are looked for word by word."""
    columns = frame.columns
    # exploding an array of one keeps Spark from splitting the text anew for each word
    marked = frame.select(*columns, F.explode(F.array(_marked(text))).alias("marked"))
    none = F.array().cast("array<string>")
    words = marked.select(*columns, F.explode(F.array(F.struct(
        _words(_template(F.col("marked"))).alias("slots"),
        F.when(F.contains("marked", F.lit(_NAME)), _words(_numeric(F.col("marked")))).otherwise(none).alias("names"),
        (_words(_plain(F.col("marked"))) if short else none).alias("plain"),
    ))).alias("words"))
    kinds = {"slots": window, "names": window, **({"plain": max(short)} if short else {})}
    fields = [f.alias(f"{kind}_{k}") for kind, count in kinds.items() for k, f in enumerate(_following(F.col(f"words.{kind}"), count))]
    places = words.select(*columns, F.size("words.slots").alias("n_words"), F.posexplode(F.arrays_zip(*fields)).alias("at", "here"))

    def hashed(kind: str, count: int) -> Column:
        return F.xxhash64(*[F.col(f"here.{kind}_{k}") for k in range(count)])

    # a text that is shorter than a window is one window
    full = F.col("at") <= F.greatest(F.col("n_words") - window, F.lit(0))
    slots, names = hashed("slots", window), hashed("names", window)
    hashes = [F.when(full, slots), F.when(full & F.col("here.names_0").isNotNull() & (names != slots), names)]
    for n in short:
        fits = (F.col("at") == 0) & (F.col("n_words") == n) if whole else F.col("at") + n <= F.col("n_words")
        hashes.append(F.when(fits, hashed("plain", n)))
    return places.select(*columns, "at", F.explode(F.array(*hashes)).alias("hash")).where("hash IS NOT NULL")


def leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, min_share: float = MIN_SHARE,
          broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Returns the
    document's id and ROW_KEY, the item_id, ``share`` (of the item's windows
    found), ``agreement`` (the lesser of two shares, where a copy fits best:
    that of slot occurrences that fit the most frequent value of their slot, and
    that of words that aren't changed names of a single occurrence; 1 without
    slots) and ``changed`` (slots with another value than the item's). Both
    shares are at least ``min_share``. Of copies that agree equally, that with
    the fewest changes counts. Null and wordless texts match nothing; repeated rows
    count once.
    """
    item = ("item_key", "item_digest")
    questions = benchmark.select(
        "item_id", *[c.alias(n) for c, n in zip(row_key("item_id", "text"), item, strict=True)], text_of("text").alias("question")
    ).dropDuplicates(item)
    n_words = questions.select(F.size(_words(_marked(F.col("question")))).alias("n")).where(F.col("n").between(1, window - 1))
    short = sorted(r.n for r in n_words.distinct().collect())
    asked = write_once(_windows(questions, F.col("question"), window, short, whole=True).drop("question").withColumnRenamed("at", "asked_at"), "questions")
    sizes = asked.groupBy(*item).agg(F.count_distinct("asked_at").alias("windows"))
    said = _windows(docs.select("doc_id", *row_key("doc_id", "text"), text_of("text").alias("said")), F.col("said"), window, short)
    sought = asked.select("item_id", *item, "asked_at", "hash")
    pair = ("doc_id", *ROW_KEY, "item_id", *item)
    met = said.drop("said").join(if_few(sought, broadcast_windows), "hash").select(*pair, "asked_at").distinct()
    near = write_once(
        met.groupBy(*pair).agg(F.count(F.lit(1)).alias("met"))
        .join(if_few(sizes, broadcast_windows), list(item))
        .withColumn("share", F.col("met") / F.col("windows"))
        .where(F.col("share") >= min_share),
        "leak-candidates",
    )
    agreed = _agreement(near, docs, questions, asked, item, window, short)
    return (
        near.join(agreed, [*ROW_KEY, *item], "left")
        .select("doc_id", *ROW_KEY, "item_id", "share", F.coalesce("agreement", F.lit(1.0)).alias("agreement"),
                F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed"))
        .where(F.col("agreement") >= min_share)
    )


def _agreement(near: DataFrame, docs: DataFrame, questions: DataFrame, asked: DataFrame, item: tuple[str, str], window: int,
               short: list[int]) -> DataFrame:
    """Per candidate pair with slots: do equal slots of the question have equal values in the document?

    A window can stand at many places of a document. An offset between document
    and question is where a copy may stand; there, each window counts at its
    place nearest to that offset. The offset that agrees best decides.
    """
    slotted = questions.select(*item, _words(_marked(F.col("question"))).alias("words")).where(
        F.exists("words", lambda w: w >= _NAME)
    )
    windows = asked.join(slotted, list(item)).select(*item, "asked_at", "hash", F.slice("words", F.col("asked_at") + 1, window).alias("asked"))
    windows = windows.where(F.exists("asked", lambda w: w >= _NAME))
    texts = docs.select(*row_key("doc_id", "text"), text_of("text").alias("said"))
    sought = write_once(near.select(*ROW_KEY).distinct(), "leak-texts")
    texts = write_once(texts.join(if_few(sought), list(ROW_KEY), "left_semi").dropDuplicates(list(ROW_KEY)), "leak-said")
    words = texts.select(*ROW_KEY, F.explode(F.array(_words(_marked(F.col("said"))))).alias("words"))
    pair = (*ROW_KEY, *item)
    wanted = near.select(*pair).join(windows, list(item))
    places = _windows(texts, F.col("said"), window, short).drop("said").join(wanted, [*ROW_KEY, "hash"])
    places = write_once(places.select(*pair, "asked_at", "asked", (F.col("at") - F.col("asked_at")).alias("offset")).distinct(), "leak-places")

    # each window at each offset, with its nearest places before and after
    grid = places.select(*pair, "offset").distinct().join(places.select(*pair, "asked_at", "asked").distinct(), list(pair))
    here = places.select(*pair, "asked_at", "offset", F.col("offset").alias("own"))
    order = Window.partitionBy(*pair, "asked_at").orderBy("offset")
    before = F.last("own", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.last("own", ignorenulls=True).over(order.orderBy(F.desc("offset")).rowsBetween(Window.unboundedPreceding, 0))
    spots = grid.join(here, [*pair, "asked_at", "offset"], "left").select("*", before.alias("before"), after.alias("after"))
    nearer = F.when(F.col("offset") - F.col("before") <= F.col("after") - F.col("offset"), F.col("before"))
    spots = spots.select(*pair, "offset", "asked_at", "asked", F.coalesce(nearer, "after", "before").alias("place"))
    slots = spots.join(words, list(ROW_KEY)).select(*pair, "offset", "asked_at", F.posexplode(F.arrays_zip(
        "asked", F.slice("words", F.col("place") + F.col("asked_at") + 1, window).alias("said"))).alias("i", "slot"))
    slots = slots.where(F.col("slot.asked") >= _NAME).select(
        *pair, "offset", "slot.asked", _plain(F.col("slot.said")).alias("said"), (F.col("asked_at") + F.col("i")).alias("at"))
    pairs = slots.groupBy(*pair, "offset", "asked", "said").agg(
        F.count(F.lit(1)).alias("count"), F.min("at").alias("first"), F.max("at").alias("last"))

    # different numbers may well become equal, different names not
    is_name = F.startswith("asked", F.lit(_NAME))
    by_asked = Window.partitionBy(*pair, "offset", "asked")
    by_said = Window.partitionBy(*pair, "offset", F.when(is_name, F.col("said")).otherwise(F.col("asked")), is_name)
    pairs = pairs.select("*", F.max(F.struct("count", "said")).over(by_asked)["said"].alias("usual"),
                         F.max(F.struct("count", "asked")).over(by_said)["asked"].alias("stands_for"),
                         (F.min("first").over(by_asked) == F.max("last").over(by_asked)).alias("once"))
    usual = F.col("said") == F.col("usual")
    fitting = usual & (~is_name | (F.col("stands_for") == F.col("asked")))
    other = usual & (F.col("said") != _plain(F.col("asked")))
    fits = pairs.groupBy(*pair, "offset").agg(
        (F.sum(F.when(fitting, F.col("count")).otherwise(0)) / F.sum("count")).alias("agreement"),
        F.count_if(other).alias("changed"), F.count_if(other & is_name & F.col("once")).alias("unproven"))
    fits = fits.join(near.select(*pair, (F.col("windows") + window - 1).alias("length")), list(pair))
    agreement = F.least("agreement", 1 - F.col("unproven") / F.col("length"))
    best = fits.groupBy(*pair).agg(F.max(F.struct(agreement.alias("agreement"), (-F.col("changed")).alias("kept"))).alias("fit"))
    return best.select(*pair, "fit.agreement", (-F.col("fit.kept")).alias("changed"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    return drop_rows(docs, leaks(docs, benchmark).select(*ROW_KEY).distinct())


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``benchmark`` items found in ``documents``."""
    found = leaks(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "item_id", F.round("share", 6).alias("share"), F.round("agreement", 6).alias("agreement"),
                        F.col("changed").alias("changed_slots"))
