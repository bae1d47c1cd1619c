"""Entry points that run the owner relations (CRM) models against a source directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from pumpjack.marts.crm import owners
from pumpjack.plans.run import publish
from pumpjack.settings import DEFAULT_CONTACT_MASKS


def crm_owner_directory(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the owner directory, warning about contacts that reference a missing company."""
    return publish(spark, source_dir, output_dir, owners.crm_owner_directory)


def masked_contacts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    policies: Mapping[str, str] = DEFAULT_CONTACT_MASKS,
) -> DataFrame:
    """Publish a masked contact list that is safe to share. `policies` maps each PII column to a mask name."""
    return publish(
        spark, source_dir, output_dir, owners.masked_contacts, contact_masks=policies
    )
