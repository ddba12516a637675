"""Deterministic hashing for sampling: the same key and seed give the same value on any cluster."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, conv, lit, md5, substring

N_BUCKETS = 10_000


def salted_hash(key: Column, salt: int | str) -> Column:
    """Return the first 32 bits of the MD5 digest of ``salt:key``, which any SQL engine can reproduce."""
    digest = md5(concat(lit(f"{salt}:"), coalesce(key.cast("string"), lit(""))))
    return conv(substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_bucket(key: Column, salt: int | str) -> Column:
    """Hash ``key`` uniformly into one of ``N_BUCKETS`` buckets, numbered from 0."""
    return (salted_hash(key, salt) % N_BUCKETS).cast("int")


def content_key(content_hash: Column, position: Column) -> Column:
    """Build a row key from the content hash and file position, distinguishing duplicates on any cluster."""
    return concat_ws(":", content_hash, position)
