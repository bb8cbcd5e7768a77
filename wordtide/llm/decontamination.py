"""Find benchmark items in documents, also with other numbers, names or units.

Numbers, names and units become typed placeholders. Windows of the resulting templates are
joined by hash. What stands in the places of an item's values must then be consistent within a
quote: one value of the item always became the same one. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.tables import WorkTables, keyed

WINDOW = 8
# Windows with fewer plain words than this say too little.
MIN_PLAIN = 5
# This many windows in common (13 words in a row), or half of a shorter item's, make a match.
MIN_WINDOWS = 6
# Items without such a window must be quoted word for word; they are looked up by their first words, 7 at most.
# Still shorter ones are everyday phrases.
MIN_WORDS = 4
# Eight words in a row hold a group of five at one of every four positions, with two plain words at least.
PROBE, STEP, MIN_PLAIN_PROBE = 5, 4, 2
MAX_BROADCAST_WINDOWS = 1_000_000

NAME, NUMBER, UNIT = "\u0001", "\u0002", "\u0003"
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams kilogram kilograms pound pounds ounce ounces ton tons "
    "ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars cent cents euro euros percent degrees meter meters metre metres kilometer kilometers kilometre kilometres"
).split()
# Words that often open a sentence; any other capitalised word counts as a name.
OPENERS = (
    "About After All Also Although An And Another Any Are As At Because Before Both But By Can Could Did Do Does During Each Either Every "
    "Few Finally First For From Given Had Has Have He Her Here His How However If In Is It Its Last Later Let Many More Most My Next No Not Now "
    "Of On Once One Only Or Other Our Out Over She Should Since So Some Such Suppose Than That The Their Then There These They This Those "
    "Three Through To Two Under Until Up Was We Were What When Where Whether Which While Who Whose Why With Without Would Yet You Your"
).split()
NAME_PATTERN = r"(?<![\p{L}\p{N}'’])(?!(?:" + "|".join(OPENERS) + r")(?!\p{L}))(\p{Lu}\p{Ll}+)"
# A number is one word, also a fraction or a date: its slashes become another sign before texts are split at them.
SLASH = "\u0004"
NUMBER_PATTERN = r"(\d+(?:[.,:/" + SLASH + r"]\d+)*)"
UNIT_PATTERN = "(" + NUMBER + r"[\d.,:" + SLASH + "]*) ?(" + "|".join(sorted(UNITS, reverse=True)) + r")\b"
BREAKS, PUNCTUATION = "\n\t\r-/|", ".,:;!?\"'()[]{}*#$%&_=+~^`<>@\\"


def template_words(text: Column, values: bool) -> Column:
    """The words of a text in lower case without punctuation, with a typed mark in place of
    each name, number and unit; with ``values``, what it stands for follows the mark."""
    kept = ("$1", "$2") if values else ("", "")
    if values:
        text = F.regexp_replace(text, r"(?<=\d)/(?=\d)", SLASH)
    text = F.regexp_replace(text, NAME_PATTERN, NAME + kept[0])
    text = F.regexp_replace(text, NUMBER_PATTERN, f" {NUMBER}{kept[0]}")
    text = F.regexp_replace(text, UNIT_PATTERN, f"$1 {UNIT}{kept[1]}")
    text = F.translate(F.lower(text), BREAKS + PUNCTUATION, " " * len(BREAKS))
    if not values:  # What is joined to a value, as in "Maria's" or "4th", belongs to it.
        text = F.regexp_replace(text, f"([{NAME}{NUMBER}{UNIT}])[^ ]+", "$1")
    return F.array_remove(F.split(text, " "), "")


def marked(word: Column) -> Column:
    return F.substring(word, 1, 1).isin(NAME, NUMBER, UNIT)


def windows_of(words: Column, size: int, step: int = 1) -> Column:
    """``at`` and ``hash`` of the windows of ``size`` words at every ``step``-th position."""

    def hashes(words: Column) -> Column:
        places = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1, F.lit(step)))
        return F.transform(places, lambda i: F.struct(i.alias("at"), F.xxhash64(F.slice(words, i, size)).alias("hash")))

    # As the variable of an outer function, the words are computed once and not for each window.
    return F.transform(F.array(words), hashes)[0]


def all_windows(texts: DataFrame, size: int, *keys: str) -> DataFrame:
    """A row per window of each text: ``keys``, ``at``, ``hash`` and its ``words`` with their values."""
    template = F.transform("words", lambda word: F.when(marked(word), F.substring(word, 1, 1)).otherwise(word))
    rows = texts.select(*keys, template_words(F.col("text"), values=True).alias("words"))
    rows = rows.select(*keys, F.explode(F.transform(F.arrays_zip(F.array("words").alias("words"), F.array(template).alias("template")), lambda x: F.transform(
        windows_of(x["template"], size), lambda w: F.struct(w["at"], w["hash"], F.slice(x["words"], w["at"], size).alias("words")))
    )[0]).alias("window"))
    return rows.select(*keys, "window.*")


def n_plain(words: Column) -> Column:
    return F.size(F.filter(words, lambda word: ~marked(word)))


def consistent(values: Column) -> Column:
    """Whether each value of the item stands for one value only."""
    return F.size(F.array_distinct(F.transform(values, lambda x: x["item_words"]))) == F.size(values)


def with_others(part: Column, parts: Column) -> Column:
    """A part of a quote with all others, the nearest first, whose values agree with it: words
    put in or left out divide a quote into parts of different shifts."""

    def add(quote: Column, other: Column) -> Column:
        values = F.array_union(quote["values"], other["values"])
        both = F.struct(quote["shift"].alias("shift"), F.array_union(quote["places"], other["places"]).alias("places"), values.alias("values"))
        return F.when(consistent(values), both).otherwise(quote)

    others = F.array_sort(F.transform(parts, lambda x: F.struct(F.abs(x["shift"] - part["shift"]).alias("distance"), x.alias("part"))))
    return F.aggregate(others, part, lambda quote, other: add(quote, other["part"]))


def distinctive(windows: DataFrame) -> DataFrame:
    """Those windows of each item that the fewest items have, so that instructions which many items
    begin with say nothing, while items of one template keep all they have in common."""
    holders = windows.groupBy("hash").agg(F.countDistinct("item_id").alias("holders"))
    windows = windows.join(holders, "hash")
    fewest = windows.groupBy("item_id").agg(F.min("holders").alias("fewest"))
    return windows.join(fewest, "item_id").where("holders = fewest").drop("holders", "fewest")


def word_for_word(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """``id``, ``text_key`` and ``item_id`` of the documents that hold all ``words`` of an item in a
    row, values included. None without items of ``MIN_WORDS`` words."""
    size = F.least(F.size("words"), F.lit(WINDOW - 1))
    items = items.where(F.size("words") >= MIN_WORDS).select("item_id", size.alias("size"), F.xxhash64(F.slice("words", 1, size)).alias("hash"), "words")
    sizes = [row["size"] for row in items.select("size").distinct().collect()]  # of 4 possible ones
    if not sizes:
        return None
    texts = docs.select("id", "text_key", template_words(F.col("text"), values=True).alias("words"))

    def starts(n: int) -> Column:
        hashes = F.coalesce(windows_of(F.col("words"), n)["hash"], F.array().cast("array<long>"))
        return F.transform(hashes, lambda h: F.struct(F.lit(n).alias("size"), h.alias("hash")))

    met = texts.select("id", "text_key", F.explode(F.array_distinct(F.concat(*[starts(n) for n in sizes]))).alias("start")).select("id", "text_key", "start.*")
    met = met.join(items, ["size", "hash"]).select(F.col("id").alias("met_id"), F.col("text_key").alias("met_key"), "item_id", F.col("words").alias("item_words"))

    def line(words: Column) -> Column:
        return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))

    found = met.join(docs, F.expr("met_id <=> id and met_key = text_key"))
    found = found.where(F.contains(line(template_words(F.col("text"), values=True)), line(F.col("item_words"))))
    return found.select("id", "text_key", "item_id").distinct()


def contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Documents that hold a benchmark item, literally or with other values.

    Each place that quotes the item counts for itself; one with enough windows and consistent
    values is enough. Returns ``id``, ``text_key``, ``item_id``, ``n_windows`` (distinct windows
    of the item in the longest such quote) and ``literal`` (one has only the item's own values). Windows that
    more items have than others of the same item don't count. Items of fewer than 8 words, or with few words
    besides values, match only word for word, values included, and count as one window; those of fewer than 4
    words match nothing. Null texts are empty; rows of the same id and text count as one.
    """
    work = WorkTables(docs.sparkSession, "decontamination")
    items = benchmark.select(F.col(item_id_col).cast("long").alias("item_id"), F.coalesce(item_text_col, F.lit("")).alias("text")).groupBy("text").agg(F.min("item_id").alias("item_id"))
    windows = all_windows(items, WINDOW, "item_id").where(n_plain(F.col("words")) >= MIN_PLAIN)
    windows = work.save(windows.select("item_id", F.col("at").alias("item_at"), "hash", F.col("words").alias("item_words")), "all-windows")
    bare = items.join(windows, "item_id", "left_anti").select("item_id", template_words(F.col("text"), values=True).alias("words"))
    bare = work.save(bare, "bare")
    windows = work.save(distinctive(windows), "windows")
    needed = windows.groupBy("item_id").agg(F.least(F.lit(MIN_WINDOWS), F.ceil(F.count("*") / 2)).alias("needed"))
    probes = work.save(all_windows(items, PROBE, "item_id").where(n_plain(F.col("words")) >= MIN_PLAIN_PROBE).select("hash").distinct(), "probes")
    if probes.count() <= MAX_BROADCAST_WINDOWS:
        probes = F.broadcast(probes)

    docs = keyed(docs, id_col, text_col)
    places = docs.select("id", "text_key", F.explode(windows_of(template_words(F.col("text"), values=False), PROBE, STEP)["hash"]).alias("hash"))
    suspects = work.save(places.join(probes, "hash", "left_semi").select("id", "text_key").distinct(), "suspects")
    same = docs["id"].eqNullSafe(suspects["id"]) & (docs["text_key"] == suspects["text_key"])
    found = work.save(docs.join(suspects, same, "left_semi").dropDuplicates(["id", "text_key"]), "texts")

    met = all_windows(found, WINDOW, "id", "text_key").join(windows, "hash")
    values = F.filter(F.arrays_zip("item_words", "words"), lambda x: marked(x["item_words"]))
    # Where the item is quoted without a word more or less, all its windows are shifted alike.
    parts = met.groupBy("id", "text_key", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.array_sort(F.collect_set("item_at")).alias("places"), F.array_sort(F.array_distinct(F.flatten(F.collect_set(values)))).alias("values")
    )
    parts = parts.where(consistent(F.col("values"))).groupBy("id", "text_key", "item_id", "places", "values").agg(F.min("shift").alias("shift"))
    parts = parts.groupBy("id", "text_key", "item_id").agg(F.collect_list(F.struct("shift", "places", "values")).alias("parts"))
    parts = parts.join(needed, "item_id").where(F.size(F.array_distinct(F.flatten("parts.places"))) >= F.col("needed"))

    def enough(parts: Column) -> Column:
        return F.filter(parts, lambda part: F.size(part["places"]) >= F.col("needed"))

    quotes = F.when(F.size(enough(F.col("parts"))) > 0, enough(F.col("parts"))).otherwise(enough(F.transform("parts", lambda part: with_others(part, F.col("parts")))))
    found = parts.select("id", "text_key", "item_id", quotes.alias("quotes")).where(F.size("quotes") > 0)
    literal = F.exists("quotes", lambda quote: F.forall(quote["values"], lambda x: x["item_words"] == x["words"]))
    n_windows = F.array_max(F.transform("quotes", lambda quote: F.size(quote["places"]))).cast("long")
    found = found.select("id", "text_key", "item_id", n_windows.alias("n_windows"), literal.alias("literal"))
    whole = word_for_word(docs, bare)
    return found if whole is None else found.union(whole.withColumns({"n_windows": F.lit(1).cast("long"), "literal": F.lit(True)}))
