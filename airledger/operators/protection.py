"""Protection of sensitive columns through one-way tokenization or reversible encryption."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aes_encrypt, col, concat, lit, sha2, try_aes_decrypt


def _secret_subquery(df: DataFrame, secret: bytes) -> Column:
    """Wrap a secret in a scalar subquery; a literal would leak into query plans and event logs."""
    return df.sparkSession.createDataFrame(pa.table({"secret": [secret]})).scalar()


def tokenize(df: DataFrame, columns: Sequence[str], salt: str) -> DataFrame:
    """Replace each column with ``<name>_token``, a salted SHA-256 hash usable as a join key."""
    prefix = _secret_subquery(df, salt.encode())
    tokens = {
        f"{name}_token": sha2(concat(prefix, col(name).cast("binary")), 256)
        for name in columns
    }
    return df.withColumns(tokens).drop(*columns)


def encrypt(df: DataFrame, columns: Sequence[str], key: bytes) -> DataFrame:
    """Encrypt string columns with AES-GCM using a 16-, 24- or 32-byte key, preserving nulls.

    Each value gets a fresh nonce and uses its column name as additional authenticated data (AAD),
    so equal values cannot be identified and ciphertext cannot be moved to another column.
    """
    if len(key) not in (16, 24, 32):
        raise ValueError("an AES key has 16, 24 or 32 bytes")
    secret = _secret_subquery(df, key)
    return df.withColumns(
        {name: aes_encrypt(name, secret, aad=lit(name)) for name in columns}
    )


def decrypt(df: DataFrame, columns: Sequence[str], key: bytes) -> DataFrame:
    """Decrypt columns produced by :func:`encrypt`. A wrong key or tampered value yields null."""
    secret = _secret_subquery(df, key)
    return df.withColumns(
        {
            name: try_aes_decrypt(name, secret, aad=lit(name)).cast("string")
            for name in columns
        }
    )
