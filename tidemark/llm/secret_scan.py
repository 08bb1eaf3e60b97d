"""Find credentials in text with SQL expressions alone.

Three kinds have a fixed form: values assigned to names like ``password``,
access keys that begin with AKIA, and long hexadecimal strings. Others show
only by being random. Long strings of an encoding's characters are tested for
it: a chi-squared test of uniform use of the alphabet, a test of the runs above
and below its middle, and a test of serial correlation.

Random strings have evenly spread p-values, ordinary ones pile up near zero, and
the shorter the strings, the less clearly. For each encoding and length band,
the p-values of the whole corpus therefore give the share of ordinary strings
above any limit, and the lowest limit with a small enough share is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.blocks import lends_names
from tidemark.session import checkpoint_root

# Kind, pattern, the group that must be long enough, and its least length.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
LEAST_LENGTH = 20
# "=" belongs to a string only at its end, as padding; inside, it parts a name from the value to be tested.
CANDIDATE = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{{LEAST_LENGTH},}}+(?:={{1,6}}(?![A-Za-z0-9+/_=-]))?"
# Encodings with their characters in order of value; a string has the first that fits it. Lower-case ones ask for a
# digit, which all but a few random strings of this length have and long words have not.
ENCODINGS = (
    ("hex", r"^[0-9a-fA-F]+$", "0123456789abcdef"),
    ("base32", r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base32_lower", r"^(?=.*[2-7])[a-z2-7]+=*$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("base36", r"^[A-Z0-9]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base36_lower", r"^(?=.*[0-9])[a-z0-9]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base62", r"^[A-Za-z0-9]+$", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base64", r"^[A-Za-z0-9+/_-]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
FALSE_SHARE = 0.05
BINS = 50
# Share of random strings, of 20 to 64 characters, whose p-value exceeds one half.
UPPER_HALF = 0.42

SPAN = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Leftmost, non-overlapping matches with their places in characters.

    The text between the matches tells where each begins, so a text is passed
    over a fixed number of times however many matches it has.
    """
    expression = F.lit(pattern)
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, expression, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, expression, F.lit(group)).alias("value"),
    )

    def add(done: Column, part: Column) -> Column:
        gap, whole, value = part["gap"], part["whole"], part["value"]
        start = (done["at"] + F.char_length(gap)).cast("int")
        end = (start + F.coalesce(F.char_length(whole), F.lit(0))).cast("int")
        span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"))
        found = F.when(F.char_length(value) >= least, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    nothing = F.array().cast(SPAN)
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), nothing.alias("found")), add, lambda done: done["found"])
    return F.when(text.rlike(pattern), found).otherwise(nothing)


def upper_tail(z: Column) -> Column:
    """Chance that a standard normal value exceeds ``z``, to about three places."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(value: Column) -> Column:
    """Struct of a string's ``encoding``, length ``band`` and ``p``, the chance that a random string looks no better."""
    encoding = alphabet = None
    for name, pattern, characters in reversed(ENCODINGS):
        fits = value.rlike(pattern)
        encoding = F.lit(name) if encoding is None else F.when(fits, name).otherwise(encoding)
        alphabet = F.lit(characters) if alphabet is None else F.when(fits, characters).otherwise(alphabet)
    plain = F.translate(F.rtrim(value, F.lit("=")), "-_", "+/")
    plain = F.when(encoding == "hex", F.lower(plain)).otherwise(plain)
    places = F.transform(F.split(plain, ""), lambda c: F.instr(alphabet, c) - 1)
    given = F.array(F.struct(encoding.alias("encoding"), F.length(alphabet).alias("size"), places.alias("places")))
    # A value bound by transform() is worked out once, however often the next step names it.
    counted = F.transform(given, lambda x: F.struct(
        x["encoding"].alias("encoding"), x["size"].cast("double").alias("size"), x["places"].alias("places"),
        F.size(x["places"]).cast("double").alias("n"),
        F.aggregate(x["places"], F.lit(0.0), lambda s, v: s + v).alias("sum"),
        F.aggregate(x["places"], F.lit(0.0), lambda s, v: s + v * v).alias("squares"),
        F.aggregate(F.array_distinct(x["places"]), F.lit(0.0), lambda s, v: s + F.pow(
            F.size(F.filter(x["places"], lambda w: w == v)), F.lit(2))).alias("repeats"),
        F.size(F.filter(x["places"], lambda v: v * 2 >= x["size"])).cast("double").alias("high"),
        F.aggregate(F.arrays_zip(x["places"].alias("a"), F.slice(x["places"], 2, 1_000_000_000).alias("b")), F.struct(
            F.lit(1.0).alias("runs"), F.lit(0.0).alias("products")), lambda s, v: F.struct(
                (s["runs"] + F.when((v["a"] * 2 >= x["size"]) != (v["b"] * 2 >= x["size"]), 1.0).otherwise(0.0)).alias("runs"),
                (s["products"] + F.coalesce(v["a"] * v["b"], F.lit(0)).cast("double")).alias("products"))).alias("along"),
    ))

    def tested(x: Column) -> Column:
        n, size, high = x["n"], x["size"], x["high"]
        free = size - 1
        uniform = (F.pow((x["repeats"] * size / n - n) / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))
        both = 2 * high * (n - high)
        spread = F.sqrt(both * (both - n) / (n * n * (n - 1)))
        runs = F.when(both > n, F.abs(x["along"]["runs"] - both / n - 1) / spread).otherwise(8.0)
        varies = x["squares"] - x["sum"] * x["sum"] / n
        serial = F.when(varies > 0, F.abs(x["along"]["products"] - x["sum"] * x["sum"] / n) / varies * F.sqrt(n)).otherwise(8.0)
        worst = F.least(upper_tail(F.least(uniform, F.lit(8.0))), 2 * upper_tail(F.least(runs, F.lit(8.0))), 2 * upper_tail(F.least(serial, F.lit(8.0))))
        return F.struct(
            x["encoding"].alias("encoding"), F.least(F.floor(F.log2(n / LEAST_LENGTH) * 2), F.lit(8)).cast("int").alias("band"),
            (1 - F.pow(1 - F.least(worst, F.lit(1.0)), F.lit(3))).alias("p"),
        )

    return F.transform(counted, tested)[0]


def limits(candidates: DataFrame) -> dict[tuple[str, int], float]:
    """Least p-value to accept for each encoding and length band, from the p-values of all candidates.

    The candidates above one half tell how many are random; what exceeds that
    number above a limit, by more than two standard errors, is ordinary. The counts come to the driver:
    50 for each of a few dozen groups at most.
    """
    counts: dict[tuple[str, int], list[int]] = {}
    bins = F.least(F.floor(F.col("p") * BINS), F.lit(BINS - 1)).cast("int")
    for row in candidates.groupBy("encoding", "band", bins.alias("bin")).count().collect():
        counts.setdefault((row["encoding"], row["band"]), [0] * BINS)[row["bin"]] = row["count"]
    found = {}
    for group, own in counts.items():
        random = sum(own[BINS // 2 :]) / UPPER_HALF
        for low in range(1, BINS // 2 + 1):
            above = sum(own[low:])
            if above and above - random <= FALSE_SHARE * above + 2 * random**0.5:
                found[group] = low / BINS
                break
    return found


@lends_names("__strings")
def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows, less their text, with array ``spans`` of the credentials found: kind, start and end in characters.

    Kinds are ``assign``, ``access``, ``hex`` and ``random``, the last for
    random strings that touch no other span. Spans are in order of their start,
    then of their kind as listed. A null or empty text has none. Other columns
    pass through; one named ``spans`` is replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("spans")
    whole = F.coalesce(F.col(text), F.lit(""))

    def named(spans: Column, rank: int, kind: str) -> Column:
        """Spans in a form that sorts by start and then by the order of the kinds."""
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    base = [named(matches(whole, pattern, group, least), k, kind) for k, (kind, pattern, group, least) in enumerate(KINDS)]
    strings = F.transform(matches(whole, CANDIDATE), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), randomness(s["value"]).alias("test")))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text]
    found = docs.select(*others, F.array_sort(F.concat(*base)).alias("spans"), strings.alias("__strings")).checkpoint()
    least = limits(found.select(F.explode("__strings.test").alias("test")).select("test.*"))

    def accepted(s: Column) -> Column:
        passes = F.lit(False)
        for (encoding, band), low in sorted(least.items()):
            passes |= (s["test"]["encoding"] == encoding) & (s["test"]["band"] == band) & (s["test"]["p"] >= low)
        return passes & ~F.exists("spans", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))

    added = named(F.filter("__strings", accepted), len(KINDS), "random")
    every = F.transform(F.array_sort(F.concat("spans", added)), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return found.select(*others, every.alias("spans"))
