"""English stop words and the Porter2 stemmer (Porter, 2002), implemented with built-in Spark expressions.

A suffix is removed only if it lies in the required region. *R1* is the region after the first consonant that follows a
vowel, and *R2* is the region after the next such consonant. A consonant y is marked as Y during stemming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    map_from_arrays,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    translate,
    try_element_at,
    when,
)

# The standard stop words for this stemmer, plus the fragments left by tokenizing contractions.
STOP_WORDS = """
    i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers herself it
    its itself they them their theirs themselves what which who whom this that these those am is are was were be been
    being have has had having do does did doing a an the and but if or because as until while of at by for with about
    against between into through during before after above below to from up down in out on off over under again further
    then once here there when where why how all any both each few more most other some such no nor not only own same so
    than too very s t can will just don should now""".split()

# Exceptions: words with irregular stems, and words that only have a plural s removed.
IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
} | {word: word for word in ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")}
POST_PLURAL_EXCEPTIONS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)

# Suffix replacements for steps 2 and 3, and the suffixes that step 4 removes.
STEP_2_SUFFIXES = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
STEP_3_SUFFIXES = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
    "ative": "",
}
STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split(),
    "",
)
# Suffixes that match only when preceded by one of the given letters.
REQUIRED_PRECEDING_LETTERS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

_VOWEL, _CONSONANT = "[aeiouy]", "[^aeiouy]"
_SYLLABLE = rf"(?>.*?{_VOWEL}{_CONSONANT}|.*)"
_BEFORE_R1 = rf"\A(?>gener|commun|arsen|{_SYLLABLE})"
_SHORT_SYLLABLE = rf"(?:{_CONSONANT}{_VOWEL}[^aeiouywxY]|\A{_VOWEL}{_CONSONANT})"


def with_stems(words: DataFrame) -> DataFrame:
    """Return each ``word`` with its ``stem``. Words must be lowercase and alphanumeric.

    Each step references the previous one several times. Write or checkpoint the result before filtering or joining on
    the stem, or predicate pushdown inlines all the steps into the filter.
    """
    word = col("word")
    stem = col("stem")
    r1 = col("r1")
    r2 = col("r2")
    df = words.select(
        "word", regexp_replace(word, rf"(\A|{_VOWEL})y", "$1Y").alias("stem")
    )
    df = df.withColumns(
        {"r1": _match_length(_BEFORE_R1), "r2": _match_length(_BEFORE_R1 + _SYLLABLE)}
    )

    # Step 1a: remove plural suffixes.
    singular = (
        when(stem.rlike(r"(?:sses|..ie[ds])\z"), _drop_last_chars(2))
        .when(stem.rlike(rf"(?:ie[ds]|{_VOWEL}.*[^us]s)\z"), _drop_last_chars(1))
        .otherwise(stem)
    )
    df = df.withColumn("stem", singular).withColumn(
        "final", when(stem.isin(*POST_PLURAL_EXCEPTIONS), stem)
    )

    # Step 1b: remove -ed and -ing, and normalize the remaining ending. Step 1c: replace a final y with i.
    base = col("base")
    needs_e = base.rlike(r"(?:at|bl|iz)\z") | (
        base.rlike(rf"{_SHORT_SYLLABLE}\z") & (length(base) <= r1)
    )
    df = df.withColumn("base", regexp_replace(stem, r"(?:eed|ed|ing)(?:ly)?\z", ""))
    uninflected = (
        when(
            stem.rlike(r"eed(?:ly)?\z"),
            when(length(base) >= r1, concat(base, lit("ee"))).otherwise(stem),
        )
        .when((base == stem) | ~base.rlike(_VOWEL), stem)
        .when(needs_e, concat(base, lit("e")))
        .otherwise(regexp_replace(base, r"([bdfgmnprt])\1\z", "$1"))
    )
    df = df.withColumn(
        "stem", regexp_replace(uninflected, rf"(.{_CONSONANT})[yY]\z", "$1i")
    )

    # Steps 2 to 4: match only the longest suffix, and leave it unchanged if it starts before the required region.
    suffix = col("suffix")
    for replacements, region in (
        (STEP_2_SUFFIXES, r1),
        (STEP_3_SUFFIXES, when(suffix == "ative", r2).otherwise(r1)),
        (STEP_4_SUFFIXES, r2),
    ):
        patterns = [
            (
                f"(?<=[{REQUIRED_PRECEDING_LETTERS[ending]}]){ending}"
                if ending in REQUIRED_PRECEDING_LETTERS
                else ending
            )
            for ending in replacements
        ]
        df = df.withColumn(
            "suffix", regexp_substr(stem, lit(rf"(?:{'|'.join(patterns)})\z"))
        )
        replaced = concat(
            _drop_last_chars(length(suffix)), _look_up(replacements, suffix)
        )
        df = df.withColumn(
            "stem",
            when(length(stem) - length(suffix) >= region, replaced).otherwise(stem),
        )

    # Step 5: remove a final e, or reduce a final ll to l.
    in_r1 = length(stem) > r1
    in_r2 = length(stem) > r2
    has_silent_e = stem.endswith("e") & (
        in_r2 | (in_r1 & ~stem.rlike(rf"{_SHORT_SYLLABLE}e\z"))
    )
    regular_stem = translate(
        when(
            has_silent_e | (stem.endswith("ll") & in_r2), _drop_last_chars(1)
        ).otherwise(stem),
        "Y",
        "y",
    )
    special_cases = [
        when(length(word) <= 2, word),
        _look_up(IRREGULAR_STEMS, word),
        col("final"),
    ]
    return df.select("word", coalesce(*special_cases, regular_stem).alias("stem"))


def _match_length(pattern: str) -> Column:
    return length(regexp_extract("stem", pattern, 0))


def _drop_last_chars(n_chars: Column | int) -> Column:
    return left("stem", length("stem") - n_chars)


def _look_up(mapping: dict[str, str], key: Column) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )
