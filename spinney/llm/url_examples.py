"""A small labelled dataset to bootstrap a URL filter until reviewed URLs from your own crawl are available.

All URLs are synthetic and are not meant to refer to real sites. Besides blocked and benign examples there are
hard negatives: harmless names with a blocked word as a substring, which teach the model to use context.
"""

import random

from pyspark.sql import DataFrame, SparkSession

from spinney.operators.frames import create_local_df

BLOCKED_WORDS = {
    "gambling": "baccarat bets betting blackjack bonus casino gambling jackpot lottery poker roulette slots wager",
    "adult": "adult camgirls erotic escort hookup nude porn sex xxx",
    "drugs": "cialis pharma pills steroids viagra",
    "scams": "cheap free giveaway loans payday prize replica sweepstakes win",
    "piracy": "crack keygen torrent warez",
    "link spam": "ads backlinks click farm popup spam track",
}
HARD_NEGATIVE_WORDS = """
    adulthood alphabets darwin essex farmers firecracker freedom freeway nobelprize nutcracker pharmacology pillars
    prizewinning replication roads soundtrack sussex threads timeslots torrential wages windows winter
""".split()
BENIGN_WORDS = """
    archive atlas bank books camping city college cooking docs election football forum games garden health history
    hospital journal kitchen library maps museum music nation news north other poetry railway recipes research school
    science software theatre travel university weather wiki
""".split()


def generate_example_urls(
    spark: SparkSession, n_rows: int = 6000, seed: int = 7
) -> DataFrame:
    """Generate ``url`` and ``blocked`` rows. Only host or path words predict the label, and many names are random."""
    rng = random.Random(seed)
    return create_local_df(
        spark,
        [_generate_example(rng) for _ in range(n_rows)],
        "url string, blocked int",
    )


def _generate_example(rng: random.Random) -> tuple[str, int]:
    def random_word() -> str:
        return "".join(rng.choices("aaeeiioubcdfghlmnprst", k=rng.randint(4, 9)))

    blocked = rng.random() < 0.35
    blocklist = " ".join(BLOCKED_WORDS.values()).split()
    words = (
        blocklist
        if blocked
        else rng.choice(
            [HARD_NEGATIVE_WORDS, BENIGN_WORDS, [random_word(), random_word()]]
        )
    )
    keywords = rng.choice(["-", "-", ""]).join(rng.sample(words, rng.choice([1, 2])))
    filler = rng.choice([random_word(), random_word(), rng.choice(BENIGN_WORDS)])
    name, page = (keywords, filler) if rng.random() < 0.7 else (filler, keywords)
    domain = rng.choice(
        ["example.com", "example.net", "example.org", "example", "test", "invalid"]
    )
    folder = rng.choice(["", "/en", "/de", "/fr", "/es", "/2021", "/page"])
    suffix = rng.choice(
        ["", "/", ".html", f"/{rng.randrange(10_000)}", f"/{random_word()}.php"]
    )
    return (
        f"https://{rng.choice(['', 'www.', 'm.', 'blog.'])}{name}.{domain}{folder}/{page}{suffix}",
        int(blocked),
    )
