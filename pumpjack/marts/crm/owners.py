"""CRM owner directory and PII-masked contact models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, lower, struct, when

from pumpjack.functions.dates import parse_iso_date
from pumpjack.functions.masks import MASKS
from pumpjack.functions.nulls import clean_text, all_not_null
from pumpjack.functions.rules import classify
from pumpjack.operators.columns import mask_columns
from pumpjack.operators.documents import parse_json
from pumpjack.operators.joins import drop_matching, lookup
from pumpjack.operators.reshape import union_tagged
from pumpjack.plans.model import ForeignKey, model
from pumpjack.sources.tables import OUTSIDE_RECORDS

# Output column name -> source CRM property.
ADDRESS = {"address": "ADDRESS", "city": "CITY", "state": "STATE"}
COMPANY_PROPERTIES = {"company_name": "NAME", **ADDRESS}
CONTACT_PROPERTIES = {
    "first_name": "FIRSTNAME",
    "last_name": "LASTNAME",
    "email": "EMAIL",
    "tax_id": "TAXID",
    "birth_date": "BIRTHDATE",
    "created_date": "CREATEDATE",
    "company_id": "ASSOCIATEDCOMPANYID",
    **ADDRESS,
}

# Regexes that infer the legal form from a lowercased company name. The first match wins.
LEGAL_FORM_PATTERNS = {
    "LLC": r"llc|l\.l\.c",
    "Trust": r"trust|revocable| tr\.?\z",
    "Estate": r"estate",
    "LP": r"l\.p\.| lp([ ,]|\z)",
    "Corporation": r"inc|corp",
}


def _extract_properties(records: DataFrame, properties: Mapping[str, str]) -> DataFrame:
    schema = "struct<" + ", ".join(f"{key} string" for key in properties.values()) + ">"
    columns = [
        clean_text(f"properties.{key}").alias(name) for name, key in properties.items()
    ]
    return parse_json(records, "properties", schema).select("record_id", *columns)


@model(OUTSIDE_RECORDS.staged("crm_company"), key=["record_id"], shared=True)
def crm_companies(records: DataFrame) -> DataFrame:
    """Flatten each company's JSON properties into columns."""
    return _extract_properties(records, COMPANY_PROPERTIES)


@model(OUTSIDE_RECORDS.staged("crm_contact"), key=["record_id"])
def crm_contacts(records: DataFrame) -> DataFrame:
    """Flatten each contact's JSON properties into columns. The result contains PII and is never stored."""
    parsed_dates = {
        name: parse_iso_date(name) for name in ("birth_date", "created_date")
    }
    return _extract_properties(records, CONTACT_PROPERTIES).withColumns(parsed_dates)


@model(
    crm_contacts,
    crm_companies,
    key=["record_id"],
    checks=[ForeignKey("company_id", crm_companies, child=crm_contacts)],
)
def crm_owner_directory(contacts: DataFrame, companies: DataFrame) -> DataFrame:
    """Union all contacts with the companies that have no contact. Company address fields take precedence."""
    company = struct(*COMPANY_PROPERTIES)
    contact_owners = lookup(
        contacts, companies, {"company_id": "record_id"}, {"company": company}
    ).select(
        "record_id",
        coalesce(concat("first_name", lit(" "), "last_name"), "email").alias(
            "full_name"
        ),
        "email",
        "company.company_name",
        *(coalesce(f"company.{name}", name).alias(name) for name in ADDRESS),
    )
    company_only = drop_matching(
        companies, contacts.select("company_id").distinct(), {"record_id": "company_id"}
    )
    owners = union_tagged(
        {
            "contact": contact_owners,
            "company_only": company_only.withColumn("full_name", col("company_name")),
        },
        "owner_source",
    )
    form_rules = [
        (lower("company_name").rlike(pattern), form)
        for form, pattern in LEGAL_FORM_PATTERNS.items()
    ]
    return owners.select(
        "record_id",
        "owner_source",
        "full_name",
        "email",
        "company_name",
        *ADDRESS,
        when(all_not_null("company_name"), classify(form_rules, "Individual")).alias(
            "legal_form"
        ),
    )


@model(crm_contacts, key=["record_id"])
def masked_contacts(
    contacts: DataFrame, *, contact_masks: Mapping[str, str]
) -> DataFrame:
    """Return contacts without street address or raw properties, masking the columns in `contact_masks`."""
    selected = contacts.select(
        "record_id",
        "first_name",
        "last_name",
        "email",
        "tax_id",
        "birth_date",
        "city",
        "state",
        "created_date",
    )
    return mask_columns(
        selected, {column: MASKS[policy] for column, policy in contact_masks.items()}
    )
