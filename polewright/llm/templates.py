"""Tokenize text into lowercase words and templates that replace numbers, names and units with typed placeholders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Scripts without spaces between words are tokenized per character: Han (IDEOGRAPHS), and Thai, Lao,
# Myanmar, Khmer and Japanese kana (UNSPACED_LETTERS).
IDEOGRAPHS = r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
UNSPACED_LETTERS = r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}\x{FF66}-\x{FF9F}"
TOKEN_PATTERN = "|".join(
    (
        # The first range is only a fast path: it lets most letters skip the remaining range checks.
        rf"[\p{{L}}\p{{M}}&&[[\x00-\x{{0DFF}}][^{IDEOGRAPHS}{UNSPACED_LETTERS}]]]++",
        r"[0-9]++(?:[.,][0-9]++)*+",
        r"[\p{L}\p{M}\p{Sc}%°]",
        r"\p{N}++",
    )
)
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of money, length, mass, volume, time, speed and temperature.
UNITS = """
    $ € £ ¥ % ° percent cent cents dollar dollars euro euros
    mm cm m km meter meters metre metres centimeter centimeters kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml liter liters litre litres cup cups gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph degree degrees celsius fahrenheit
""".split()
# Words that often start a sentence or a question, and so are capitalised without being names.
SENTENCE_STARTERS = """
    a after all an and as at because before but by calculate can compute did do does each every find for from given he
    her his how i if in is it its let my no not now of on or our she so solve some suppose that the their then there
    these they this to we what when where which while who why with you your
""".split()


def with_words_and_template(df: DataFrame) -> DataFrame:
    """Add ``words`` and ``template`` arrays for ``text``, aligned by position. Null text yields empty arrays."""
    df = df.withColumn(
        "tokens",
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(TOKEN_PATTERN), 0),
    )
    df = df.withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
    return df.withColumn("template", F.zip_with("tokens", "words", _placeholder)).drop(
        "tokens"
    )


def template_or_words() -> Column:
    """Return ``template`` where ``is_template`` is true, otherwise ``words``.

    Names are detected by capitalisation, so only ``words`` can match a duplicate with different casing.
    """
    return F.when(F.col("is_template"), F.col("template")).otherwise(F.col("words"))


def windows(df: DataFrame) -> DataFrame:
    """Explode ``view`` into sliding windows of ``width`` tokens, with ``start`` (1-based), ``tokens`` and ``hash``."""
    num_windows = F.size("view") - F.col("width") + 1
    df = df.withColumn(
        "start", F.explode(F.when(num_windows > 0, F.sequence(F.lit(1), num_windows)))
    )
    return df.withColumn("tokens", F.slice("view", "start", "width")).withColumn(
        "hash", hash_tokens("tokens")
    )


def hash_tokens(
    tokens_column: str, is_template: Column | str = "is_template"
) -> Column:
    return F.xxhash64(is_template, tokens_column)


def is_slot(token: Column) -> Column:
    return token.isin(NUMBER, NAME, UNIT)


def length_in_words(tokens_column: str) -> Column:
    """Estimate the word count. An ideograph counts as 0.5 words, and a letter of another unspaced script as 0.25."""

    def get_token_weight(token: Column) -> Column:
        return (
            F.when(token.rlike(f"[{IDEOGRAPHS}]"), 0.5)
            .when(token.rlike(f"[{UNSPACED_LETTERS}]"), 0.25)
            .otherwise(1)
        )

    return F.aggregate(
        tokens_column, F.lit(0.0), lambda acc, token: acc + get_token_weight(token)
    )


def _placeholder(token: Column, word: Column) -> Column:
    return (
        F.when(word.between("0", ":") | word.isin(NUMBER_WORDS), NUMBER)
        .when(word.isin(UNITS), UNIT)
        .when((token != word) & ~word.isin(SENTENCE_STARTERS), NAME)
        .otherwise(word)
    )
