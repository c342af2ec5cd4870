"""Generate synthetic training samples for the secret scanner from an unlabelled corpus."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.session import get_task_slots

# Character sets commonly used for keys and tokens.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.ascii_lowercase + string.digits,
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
)
# Words that are common in source code identifiers but may be missing from a prose corpus.
CODE_WORDS = """abstract access account adapter address allocate application argument array async attribute
    authentication background base block body buffer builder button byte cache callback change channel check class
    client column command component config configuration connection content context controller convert count create
    current customer data database default delete dependency description development dialog directory display document
    download element enabled engine entry environment error event exception execute export expression factory field
    file filter format frame function generator get global group handler header helper http identifier image
    implementation import index information initialize input instance interface international item java json key layout
    length library license listener load local lock login manager mapping maximum memory message method minimum model
    module name network node notification number object offset option order output package parameter parser password
    path payment policy pool process production project property provider proxy public python query queue reader
    record reference registry remove repository request resource response result retry row schema script search
    security select server service session set size socket source state status storage stream string support system
    table task template test text thread timeout token transaction type update url user utils validate value
    variable version view widget window with worker wrapper writer""".split()


def build_labelled_samples(
    docs: DataFrame, sample_documents: int = 2_000, n_synthetic: int = 30_000
) -> DataFrame:
    """Return ``text`` and ``is_random`` rows for word-based identifiers and ``n_synthetic`` random keys.

    The words come from the ``sample_documents`` texts with the smallest hashes, and from ``CODE_WORDS``.
    """
    spark = docs.sparkSession
    text_hash = F.xxhash64("text")
    max_hash = (
        docs.select(text_hash.alias("lot"))
        .orderBy("lot")
        .limit(sample_documents)
        .agg(F.max("lot"))
        .first()[0]
    )
    sampled = (
        docs.filter(text_hash <= F.lit(max_hash))
        .select("text")
        .distinct()
        .repartition(get_task_slots(spark))
    )
    phrases = F.regexp_extract_all(F.lower("text"), F.lit("[a-z]+(?: [a-z]+){0,2}"), 0)
    corpus_phrases = sampled.select(F.explode(phrases).alias("phrase"))
    random_words = (
        F.lit(CODE_WORDS)[_random_index(len(CODE_WORDS), "id", F.lit(position))]
        for position in range(3)
    )
    code_phrases = spark.range(n_synthetic).select(
        F.concat_ws(" ", *random_words).alias("phrase")
    )
    identifiers = corpus_phrases.union(code_phrases).select(
        _random_identifier().alias("text"), F.lit(False).alias("is_random")
    )
    return identifiers.union(_random_keys(spark, n_synthetic))


def _random_index(n_choices: int | Column, *seed: str | Column) -> Column:
    return F.pmod(F.xxhash64(*seed), n_choices).cast("int")


def _random_identifier() -> Column:
    """Format ``phrase`` in a common naming convention, occasionally adding a numeric suffix."""
    phrase = F.col("phrase")
    title_case = F.initcap("phrase")
    camel_case = F.concat(phrase.substr(1, 1), F.substr(title_case, F.lit(2)))
    styles = [
        (camel_case, ""),
        (title_case, ""),
        (title_case, "-"),
        (title_case, "_"),
        (F.upper(phrase), "_"),
        (F.upper(phrase), ""),
    ]
    styles += [(phrase, separator) for separator in ("_", "-", "/", "")]
    variants = F.array(
        *(F.replace(words, F.lit(" "), F.lit(separator)) for words, separator in styles)
    )
    suffix = F.concat(
        F.lit(["", "_", "-", "/"])[_random_index(4, phrase, F.lit(1))],
        _random_index(40, phrase, F.lit(2)),
    )
    return F.concat_ws(
        "",
        variants[_random_index(len(styles), phrase)],
        F.when(_random_index(8, phrase, F.lit(3)) == 0, suffix),
    )


def _random_keys(spark: SparkSession, count: int) -> DataFrame:
    alphabet = F.lit(list(KEY_ALPHABETS))[F.col("id") % len(KEY_ALPHABETS)]

    def sample_character(position: Column) -> Column:
        return F.substr(
            alphabet, 1 + _random_index(F.length(alphabet), "id", position), F.lit(1)
        )

    key = F.array_join(
        F.transform(F.sequence(F.lit(1), F.lit(40)), sample_character), ""
    )
    return spark.range(count).select(key.alias("text"), F.lit(True).alias("is_random"))
