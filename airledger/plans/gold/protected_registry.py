"""Airline registry for gold users, who must not see tax IDs, addresses, phone numbers or emails."""

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import base64, lit, replace

from airledger.columns import CODE_PAIR, LEGAL_NAME, SENSITIVE_FIELDS
from airledger.operators.protection import decrypt, encrypt, tokenize
from airledger.sources.snapshot import overwrite_table
from airledger.sources.tables import publish_as_view, read_table
from airledger.workspace import resolve_job_folder

PROTECTED_VIEW = "companhias_aereas_protegidas"


def publish_tokenized(registry: DataFrame, salt: str) -> DataFrame:
    """Publish the registry with one-way tokens in place of its sensitive columns."""
    projected = registry.select("row_id", LEGAL_NAME, CODE_PAIR, *SENSITIVE_FIELDS)
    return publish_as_view(tokenize(projected, SENSITIVE_FIELDS, salt), PROTECTED_VIEW)


def write_encrypted(registry: DataFrame, path: str, key: bytes) -> DataFrame:
    """Write the registry with its sensitive columns encrypted; the key is not stored."""
    projected = registry.select("row_id", LEGAL_NAME, *SENSITIVE_FIELDS)
    return overwrite_table(encrypt(projected, SENSITIVE_FIELDS, key), path)


def airlines_protected_view(
    spark: SparkSession, data_dir: str, salt: str = "example-salt"
) -> DataFrame:
    """Publish the registry with deterministic, joinable tokens; use a secret salt for real data."""
    return publish_tokenized(read_table(spark, data_dir, "airlines_raw"), salt)


def airlines_encrypted_store(
    spark: SparkSession,
    data_dir: str,
    key: bytes | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Write the encrypted registry and read it back decrypted.

    ``cnpj_cipher`` holds the Base64-encoded tax ID ciphertext. If ``key`` is omitted, a random key
    is generated for this call, and only the returned DataFrame can decrypt the table.
    """
    key = secrets.token_bytes(32) if key is None else key
    registry = read_table(spark, data_dir, "airlines_raw")
    encrypted = write_encrypted(
        registry, resolve_job_folder(spark, folder, "encrypted-registry"), key
    )
    with_ciphertext = encrypted.withColumn(
        "cnpj_cipher", replace(base64("cnpj"), lit("\r\n"))
    )
    return decrypt(with_ciphertext, SENSITIVE_FIELDS, key).select(
        "row_id", LEGAL_NAME, "cnpj_cipher", *SENSITIVE_FIELDS
    )
