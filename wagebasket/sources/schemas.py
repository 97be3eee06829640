"""Schemas of the source tables."""

SOURCE_COLUMNS = {
    "prices": {
        "price_id": "bigint",
        "category_code": "bigint",
        "date_from": "date",
        "value": "decimal(18,2)",
        "region_code": "string",
        "received_at": "timestamp_ntz",
    },
    "categories": {
        "code": "bigint",
        "name": "string",
        "price_value": "double",
        "price_unit": "string",
    },
    "payroll": {
        "payroll_id": "bigint",
        "industry_branch_code": "string",
        "payroll_year": "int",
        "payroll_quarter": "int",
        "value_type_code": "int",
        "calculation_code": "int",
        "value": "decimal(18,2)",
        "received_at": "timestamp_ntz",
    },
    "industries": {"code": "string", "name": "string"},
    "economies": {
        "country": "string",
        "year": "int",
        "gdp": "decimal(24,2)",
        "population": "bigint",
    },
    "countries": {"country": "string", "continent": "string"},
    "price_revisions": {
        "revision_id": "bigint",
        "price_id": "bigint",
        "change_type": "string",
        "category_code": "bigint",
        "date_from": "date",
        "value": "decimal(18,2)",
        "region_code": "string",
        "revised_at": "timestamp_ntz",
        "reason": "string",
    },
}
# Manually entered food codes and their prices are stored in separate tables.
SOURCE_COLUMNS |= {
    f"extra_{table}": SOURCE_COLUMNS[table] for table in ("categories", "prices")
}

# Columns required to answer the study's five research questions.
STUDY_COLUMNS = {
    "prices": ("category_code", "date_from", "value"),
    "categories": ("code", "name", "price_value", "price_unit"),
    "payroll": (
        "industry_branch_code",
        "payroll_year",
        "value_type_code",
        "calculation_code",
        "value",
    ),
    "industries": ("code", "name"),
    "economies": ("country", "year", "gdp"),
}

# Optional partition column of each fact table. For prices it must be the year of ``date_from``.
YEAR_COLUMNS = {"prices": "year_id", "payroll": "payroll_year"}


def get_schema_ddl(table: str) -> str:
    """Return a source table's schema as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in SOURCE_COLUMNS[table].items()
    )
