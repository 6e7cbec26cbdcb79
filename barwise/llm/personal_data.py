r"""Personal data: addresses and numbers of known form, and others that stand where these do.

E-mail addresses, IP addresses, card numbers and phone numbers are found by their form. They
are the seeds: the words next to them, such as ``call me on``, make patterns. A pattern is
trusted as far as what stands in it is known to be of one kind, and other strings
with digits are believed as far as they stand in trusted patterns. These two steps take
turns, so that what one pattern finds can lend trust to the next. Whatever is believed in
the end is personal data wherever it occurs.

Texts are read once, by Spark's own functions. What travels between tasks is one short row
for each string with digits. Patterns and strings that are very common are combined before
they travel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.text import once
from barwise.session import write_table

KINDS = ["email", "ip", "card", "phone"]
# Matches are those of the plain expression in each comment. Runs are possessive and begin at their first
# character, or where the last match ended, so that long runs take linear time and no stack.
_FORMS = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    # [0-9]([\x20-]?[0-9])+
    "card": ("[0-9]", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]"),
    # anything with a digit or an at sign, and the groups of digits that follow it
    "other": ("[0-9@]", r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+(?:\x20[(]?[0-9]\S*+)*+"),
}
_IP_PARTS = r"^(0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})(\.|$)){4}$"
_WORD = r"[a-z\x{80}-\x{10FFFF}]+"
_NOT_IN_NUMBERS = r"[^0-9]"
CONTEXT_CHARS = 60
# Other strings need so many letters and digits, and so many digits unless they have an at sign.
LEAST_CHARS, LEAST_DIGITS = 6, 4

ROUNDS = 3
# A pattern needs so many known strings of one kind, and this share of all that stands in it.
LEAST_KNOWN = 5
LEAST_TRUST = 0.6


def _matches(text: Column, kind: str) -> Column:
    """All matches of a form, each with the characters before it, back to the last match or the start."""
    there, form = _FORMS[kind]

    def each(pieces: Column, values: Column) -> Column:
        return F.transform(values, lambda value, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("no"), F.char_length(F.get(pieces, i)).alias("gap"), value.alias("value"),
            F.right(F.get(pieces, i), F.lit(CONTEXT_CHARS)).alias("before"),
            F.left(F.get(pieces, i + 1), F.lit(CONTEXT_CHARS)).alias("after")))

    return F.when(text.rlike(there), once(F.split(text, form, -1), lambda pieces: F.when(F.size(pieces) > 1, once(
        F.regexp_extract_all(text, F.lit(form), F.lit(0)), lambda values: each(pieces, values)))))


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right is doubled, and its own digits summed; ten must divide the total."""
    place = F.sequence(F.lit(1), F.char_length(digits))

    def worth(i: Column) -> Column:
        digit = F.substring(digits, -i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).otherwise(2 * digit - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(place, worth), F.lit(0), lambda total, x: total + x) % 10 == 0


def _is_valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, _NOT_IN_NUMBERS, "")
    n = F.char_length(digits)
    return (F.when(kind == "email", True).when(kind == "ip", value.rlike(_IP_PARTS))
            .when(kind == "card", F.when(n.between(16, 19), _passes_luhn(digits)).otherwise(False))
            .when(kind == "phone", n.between(8, 15))
            .otherwise((F.char_length(F.regexp_replace(value, r"[^A-Za-z0-9]", "")) >= LEAST_CHARS)
                       & (value.contains("@") | (n >= LEAST_DIGITS))))


def found_strings(keyed: DataFrame) -> DataFrame:
    """(key, kind, start, stop, value, before, after) for each string of known form, and each other with digits.

    keyed has (key, matches). Strings of kind ``other`` never overlap those of known form.
    """
    in_text = Window.partitionBy("key", "kind").orderBy("no").rowsBetween(Window.unboundedPreceding, 0)
    length = F.char_length("value")
    placed = (keyed.select("key", F.explode("matches").alias("match")).select("key", "match.*")
              .withColumn("stop", F.sum(F.col("gap") + length).over(in_text)).withColumn("start", F.col("stop") - length)
              .filter(_is_valid(F.col("kind"), F.col("value"))))
    # the punctuation around other strings isn't part of them
    other = F.col("kind") == "other"
    left = F.regexp_extract("value", r"^[^A-Za-z0-9+(]*+", 0)
    right = F.reverse(F.regexp_extract(F.reverse("value"), r"^[^A-Za-z0-9)]*+", 0))
    placed = placed.withColumns({
        "start": F.when(other, F.col("start") + F.char_length(left)).otherwise(F.col("start")),
        "stop": F.when(other, F.col("stop") - F.char_length(right)).otherwise(F.col("stop"))})
    # where several start together, those of known form come first, so that the others see them
    known_stop, known_start = F.when(~other, F.col("stop")), F.when(~other, F.col("start"))
    rising = Window.partitionBy("key").orderBy("start", other).rowsBetween(Window.unboundedPreceding, 0)
    falling = Window.partitionBy("key").orderBy(F.desc("start"), other).rowsBetween(Window.unboundedPreceding, 0)
    near = placed.withColumns({"last_stop": F.max(known_stop).over(rising), "next_start": F.min(known_start).over(falling)})
    free = (F.coalesce("last_stop", F.lit(-1)) <= F.col("start")) & (F.coalesce("next_start", F.col("stop")) >= F.col("stop"))
    return near.filter(~other | free).select("key", "kind", "start", "stop", "value", "before", "after")


def _patterns() -> Column:
    """The words around a string: the last, the last two, and the last with the next."""
    before = F.regexp_extract_all(F.lower("before"), F.lit(_WORD), F.lit(0))
    last, one_before = F.try_element_at(before, F.lit(-1)), F.try_element_at(before, F.lit(-2))
    following = F.try_element_at(F.regexp_extract_all(F.lower("after"), F.lit(_WORD), F.lit(0)), F.lit(1))
    gap = F.lit(" _ ")
    return F.array_compact(F.array(F.concat(last, gap), F.concat(one_before, F.lit(" "), last, gap), F.concat(last, gap, following)))


def believed_strings(strings: DataFrame) -> DataFrame:
    """(name, kind) for strings of unknown form that stand in trusted patterns.

    strings has (kind, value, before, after); a name is a string's letters and digits.
    """
    name = F.lower(F.regexp_replace("value", r"[^A-Za-z0-9@]", "")).alias("name")
    links = write_table(strings.select("kind", name, F.explode(_patterns()).alias("pattern")).distinct(), "pattern-links")
    seeds = links.filter("kind != 'other'").select("pattern", "name", "kind", F.lit(1.0).alias("belief"))
    unknown = links.filter("kind = 'other'").select("pattern", "name")
    sizes = links.groupBy("pattern").agg(F.count("*").alias("n"), F.count_if(F.col("kind") != "other").alias("n_known"))
    # patterns without enough seeds can still be trusted for what others have found
    sizes = sizes.filter(F.col("n") > F.lit(LEAST_KNOWN - 1))
    believed = None
    for _ in range(ROUNDS):
        known = seeds if believed is None else seeds.unionByName(unknown.join(believed, "name"))
        trust = (known.groupBy("pattern", "kind").agg(F.sum("belief").alias("known")).join(sizes, "pattern")
                 .withColumn("trust", F.col("known") / F.col("n"))
                 .filter((F.col("known") >= LEAST_KNOWN) & (F.col("trust") >= LEAST_TRUST)))
        # a string is doubted only if all of its patterns are wrong
        doubt = F.exp(F.sum(F.log(1 - F.least("trust", F.lit(0.999)))))
        believed = write_table(
            unknown.join(trust.select("pattern", "kind", "trust"), "pattern").groupBy("name", "kind").agg((1 - doubt).alias("belief"))
            .groupBy("name").agg(F.max_by("kind", F.struct("belief", "kind")).alias("kind"), F.max("belief").alias("belief")),
            "believed-strings")
    return believed.select("name", "kind")


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, spans), one row per input row, in which spans are (``place``, ``start``, ``stop``, ``kind``, ``by_form``).

    ``start`` and ``stop`` count characters from 0, the last one excluded. Spans are sorted by
    kind in the order of ``KINDS``, whose index is ``place``, then by start. ``by_form`` is false
    for what only its surroundings gave away. Null and empty texts have no spans. Repeated rows
    have the same spans, and count once towards a pattern. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    matches = F.flatten(F.array_compact(F.array(*(_matches(text, kind) for kind in _FORMS))))
    keyed = write_table(docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("key"), matches.alias(
        "matches")), "texts-with-matches")
    strings = write_table(found_strings(keyed.filter(F.size("matches") > 0)), "strings")
    name = F.lower(F.regexp_replace("value", r"[^A-Za-z0-9@]", "")).alias("name")
    by_context = strings.filter("kind = 'other'").select("key", "start", "stop", name).join(believed_strings(strings), "name")
    spans = strings.filter("kind != 'other'").select("key", "kind", "start", "stop", F.lit(True).alias("by_form")).unionByName(
        by_context.select("key", "kind", "start", "stop", F.lit(False).alias("by_form")))
    place = F.array_position(F.lit(KINDS), F.col("kind")).cast("int") - 1
    by_text = spans.groupBy("key").agg(F.array_sort(F.collect_list(F.struct(
        place.alias("place"), "start", "stop", "kind", "by_form"))).alias("spans"))
    return keyed.select("id", "key").join(by_text, "key", "left").select(
        F.col("id").alias(id_col), F.coalesce("spans", F.array().cast(by_text.schema["spans"].dataType)).alias("spans"))
