"""Synthetic labelled URLs to use as seed data for a crawl that has no reviewed labels yet.

URLs are generated from the topics below, under reserved domains. A blocked URL contains its topic
in the host, the path or both. All other parts are sampled identically for both labels, so a model
learns nothing from subdomains, suffixes, languages or numbers.
"""

from __future__ import annotations

import random
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyfit.session import create_local_df

# Keywords typical of gambling, adult, drug, loan, piracy and link spam sites.
BLOCKED_TOPICS = """
    casino poker slots jackpot roulette betting bets bookmaker lottery blackjack
    adult porn xxx escort camgirls hookup nude
    pills viagra cialis steroids no-prescription
    payday loans fast-cash get-rich binary-options
    warez keygen cracked torrent replica
    spam backlinks buy-followers free-prize
""".split()
# News, reference, education, shopping and hobby keywords, plus hard negatives resembling the above.
ALLOWED_TOPICS = """
    news journal weather politics economy sports culture science health opinion
    wiki library archive museum dictionary history atlas manual docs standards
    university school course lecture research tutorial software forum council charity
    books furniture garden recipes travel music photos cycling chess theatre
    alphabet diabetes between education occasion spillway pillow timeslot sussex replication
""".split()
_SUBDOMAINS = ("", "www.", "m.", "blog.", "shop.")
_DOMAINS = ("example.com", "example.net", "example.org", "example", "test")
_PATH_PREFIXES = ("", "/en", "/de", "/fr", "/es", "/posts", "/2021")
_PATH_SUFFIXES = ("", "/", ".html", ".php")


def _generate_example(rng: random.Random) -> dict:
    def generate_name(topics: list[str]) -> str:
        brand = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 7)))
        if topics is ALLOWED_TOPICS and rng.random() < 0.4:
            return brand
        return rng.choice(["", "-"]).join(rng.sample([brand, rng.choice(topics)], 2))

    blocked_parts = rng.choice([(), (), (), (), ("host",), ("path",), ("host", "path")])
    host = generate_name(BLOCKED_TOPICS if "host" in blocked_parts else ALLOWED_TOPICS)
    page = generate_name(BLOCKED_TOPICS if "path" in blocked_parts else ALLOWED_TOPICS)
    path = f"{rng.choice(_PATH_PREFIXES)}/{page}/{rng.randrange(10_000)}{rng.choice(_PATH_SUFFIXES)}"
    url = f"https://{rng.choice(_SUBDOMAINS)}{host}.{rng.choice(_DOMAINS)}{path}"
    return {"url": url, "blocked": bool(blocked_parts)}


def generate_seed_urls(spark: SparkSession, n_urls: int = 3_000) -> DataFrame:
    """Generate ``n_urls`` deterministic rows of ``url`` and ``blocked``."""
    rng = random.Random(0)
    examples = [_generate_example(rng) for _ in range(n_urls)]
    return create_local_df(spark, examples, {"url": pa.string(), "blocked": pa.bool_()})
