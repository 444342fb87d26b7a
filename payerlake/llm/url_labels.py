"""A seed dataset of labelled URLs, for users without their own training data.

The URLs are synthetic, built under reserved domains from words typical of wanted and unwanted sites. Both classes
use the same templates, so a model learns the words rather than the URL structure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from payerlake.llm.frames import array_literal

# Gambling, adult content, drug spam, advertising and tracking, scams and piracy.
UNWANTED_WORDS = """
    casino poker slots bets betting jackpot roulette lottery
    adult porn xxx escort nude camgirls
    pills viagra cialis steroids
    ads adserver tracker popunder clickbait spam linkfarm
    payday giveaway replica warez keygen torrent
""".split()

WANTED_WORDS = """
    news daily herald journal gazette weather sport travel recipes garden health clinic hospital nursing
    science research physics biology mathematics history literature language theatre music museum library archive
    university college school learning tutorial manual reference docs wiki forum answers software engineering
    council government statistics northern southern nachrichten wissen zeitung bibliotheque recherche noticias ciencia
""".split()

URL_TEMPLATES = (
    "https://{word}.example.com/",
    "http://www.{word}.example.net/en/2041",
    "https://m.best-{word}.example.org/de/357.html",
    "http://blog.{word}-online.example/fr/9168/",
    "https://www.example.org/es/{word}/72",
)


def build_seed_labels(spark: SparkSession) -> DataFrame:
    """Return a ``url`` and ``blocked`` label for every combination of word and template."""
    rows = [
        {"url": template.format(word=word), "blocked": blocked}
        for blocked, vocabulary in ((True, UNWANTED_WORDS), (False, WANTED_WORDS))
        for word in vocabulary
        for template in URL_TEMPLATES
    ]
    return spark.range(0, 1, 1, 1).select(
        inline(array_literal(rows, "array<struct<url: string, blocked: boolean>>"))
    )
