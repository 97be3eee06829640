"""Source table builders for tests. All names and values are synthetic."""

from __future__ import annotations

import itertools
import random
import unicodedata
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wagebasket.sources.schemas import SOURCE_COLUMNS

MAX_PRICE = "9999999999999999.99"
MAX_GDP = "9999999999999999999999.99"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(24,2)": pa.decimal128(24, 2),
}
_ids = itertools.count(1_000_000)


def write_rows(path: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file with a source table's schema; omitted columns are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in SOURCE_COLUMNS[table].items()}
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_tables(folder: Path, **rows_by_table: Iterable[Mapping]) -> str:
    for table in SOURCE_COLUMNS:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def _to_date(value: int | str | date | None) -> date | None:
    if isinstance(value, int):
        return date(value, 6, 1)
    return date.fromisoformat(value) if isinstance(value, str) else value


def _to_datetime(value: str | date) -> datetime:
    return datetime.fromisoformat(str(value))


def category(code, name, quantity=1.0, unit="kg") -> dict:
    return {"code": code, "name": name, "price_value": quantity, "price_unit": unit}


def industry(code, name) -> dict:
    return {"code": code, "name": name}


def economy(country, year, gdp, population=None) -> dict:
    return {
        "country": country,
        "year": year,
        "gdp": money(gdp),
        "population": population,
    }


def price(
    code, date_from, value, region="R01", received="2015-01-01", price_id=None
) -> dict:
    """Build a price row. If `date_from` is a year, use June 1 of that year."""
    return {
        "price_id": next(_ids) if price_id is None else price_id,
        "category_code": code,
        "date_from": _to_date(date_from),
        "value": money(value),
        "region_code": region,
        "received_at": _to_datetime(received),
    }


def wage(
    code, year, value, quarter=1, kind=5958, basis=100, received="2015-01-01"
) -> dict:
    return {
        "payroll_id": next(_ids),
        "industry_branch_code": code,
        "payroll_year": year,
        "payroll_quarter": quarter,
        "value_type_code": kind,
        "calculation_code": basis,
        "value": money(value),
        "received_at": _to_datetime(received),
    }


def revision(
    revision_id,
    price_id,
    change_type,
    revised_at,
    code=None,
    date_from=None,
    value=None,
) -> dict:
    return {
        "revision_id": revision_id,
        "price_id": price_id,
        "change_type": change_type,
        "category_code": code,
        "date_from": _to_date(date_from),
        "value": money(value),
        "revised_at": _to_datetime(revised_at),
    }


def make_degenerate_tables() -> dict[str, list[dict]]:
    """Build constant, doubling and periodic series with ties, perfect fits and collinear terms."""
    years = range(2005, 2024)
    series = {
        "flat": [100 for _ in years],
        "doubling": [2 ** (year - 2000) for year in years],
        "alternating": [100 * 2 ** (year % 2) for year in years],
        "alternating too": [300 * 2 ** (year % 2) for year in years],
        "three-year": [1000 + year % 3 for year in years],
    }
    points = [
        (code, name, year, value)
        for code, (name, values) in enumerate(series.items())
        for year, value in zip(years, values)
    ]
    return {
        "categories": [
            category(code, f"Mléko {name}") for code, name in enumerate(series)
        ],
        "prices": [price(code, year, value) for code, _, year, value in points],
        "industries": [industry(name, name) for name in series],
        "payroll": [wage(name, year, value) for _, name, year, value in points],
        "economies": [
            economy(f"Czech {name}", year, value) for _, name, year, value in points
        ],
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Build tables with nulls, duplicates, gaps, rounding ties, negative means and extremes."""
    rng = random.Random(seed)
    prices = _make_edge_case_prices(rng)
    return {
        "categories": _make_edge_case_categories(),
        "prices": prices,
        "industries": [
            industry(code, name)
            for code, name in zip(
                "ABCDEFGH", ["Mill", "Mill", "mill", "Mine ", None, "", "Ž", "😀"]
            )
        ],
        "payroll": _make_edge_case_payroll(rng),
        "economies": _make_edge_case_economies(rng),
        "countries": [
            {"country": "Czechland", "continent": "Europe"},
            {"country": "Hugeland", "continent": "europe "},
            {"country": "czech shore", "continent": None},
            {"country": "Nowhere", "continent": "Europe"},
        ],
        "price_revisions": _make_edge_case_revisions(
            rng, [row["price_id"] for row in prices]
        ),
    }


def _sample_with_edge_cases(rng: random.Random, default, *edge_cases):
    return default if rng.random() < 0.93 else rng.choice(edge_cases)


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + [rows[len(rows) // 2]] * 40
    rng.shuffle(rows)
    return rows


def _make_edge_case_categories() -> list[dict]:
    return [
        category(1, "Mléko", 1.0, "l"),
        category(2, "Mléko", 0.5, "l"),
        category(3, unicodedata.normalize("NFD", "Mléko"), float("nan"), "l"),
        category(4, "CHLEB", float("inf")),
        category(5, 'Chléb, "dark"\r\n\\ ' + "x" * 3000 + " ", 0.0),
        category(6, "", None, None),
        category(7, None, None, None),
        category(8, " Mléko", -1.0),
        category(9, "Saffron"),
        category(10, "Refund"),
        category(11, "Mléko", None, "l"),
    ]


def _make_edge_case_prices(rng: random.Random) -> list[dict]:
    rows = [
        price(9, 2008, "0.01"),
        price(9, 2009, MAX_PRICE),
        price(9, 2009, MAX_PRICE),
    ]
    rows += [
        price(9, 2010, "0.03"),
        price(9, 2023, MAX_PRICE),
        price(1, "2099-12-31", 5),
    ]
    for code, year in itertools.product([*range(1, 9), 10], range(2007, 2024)):
        for _ in range(rng.choice([0, 1, 2, 2, 4, 4, 9, 16]) if code != 1 else 30):
            day = date(year, 1, 1) + timedelta(rng.randrange(365))
            cents = rng.randrange(8, 14) * (-1 if code == 10 else 1)
            value = (
                None
                if code == 7
                else _sample_with_edge_cases(rng, cents / 100, None, 0, cents / 10, -1)
            )
            rows.append(
                price(
                    _sample_with_edge_cases(rng, code, None, 99),
                    _sample_with_edge_cases(rng, day, None, "1970-01-01"),
                    0 if (code, year) == (4, 2012) else value,
                    rng.choice(["R01", "R01", "r01", "", None]),
                    day + timedelta(rng.choice([-2, 0, 1, 30, 31, 500])),
                )
            )
    return _add_duplicates(rng, rows)


def _make_edge_case_payroll(rng: random.Random) -> list[dict]:
    rows = [wage("H", 2020, 1), wage("H", 2021, MAX_PRICE), wage("H", 2022, "0.49")]
    rows += [wage("A", 2**31 - 1, 5), wage("A", 2**31 - 2, 9), wage("A", -5, 5)]
    for code, year, quarter in itertools.product(
        "ABCDEFG", range(2008, 2025), range(1, 5)
    ):
        if (code, year) in {("C", 2013), ("D", 2010), ("D", 2011)}:
            continue
        wage_value = {"E": None, "F": 16, "G": rng.randrange(-9, 6)}.get(
            code, rng.randrange(14, 22)
        )
        received = date(year, 3 * quarter, 28) + timedelta(rng.choice([20, 50, 400]))
        for value_type, value in ((5958, wage_value), (7310, rng.randrange(-1, 9))):
            rows.append(
                wage(
                    _sample_with_edge_cases(rng, code, None, code.lower()),
                    _sample_with_edge_cases(rng, year, None, 1900, 9999),
                    _sample_with_edge_cases(rng, value, None),
                    _sample_with_edge_cases(rng, quarter, 0, 5, None),
                    _sample_with_edge_cases(rng, value_type, None),
                    _sample_with_edge_cases(rng, 100, 250, None),
                    received,
                )
            )
    return _add_duplicates(rng, rows)


def _make_edge_case_economies(rng: random.Random) -> list[dict]:
    rows = [
        economy("Hugeland", 2000, "0.03"),
        economy("Hugeland", 2001, "99999999999999.99"),
    ]
    rows += [economy("Hugeland", 2002, MAX_GDP), economy("Hugeland", 2003, MAX_GDP)]
    rows += [
        economy("Hugeland", 2003, MAX_GDP[:-1] + "8"),
        economy("Czechland", None, 5),
    ]
    rows += [economy("Czech Flats", year, 70) for year in range(2008, 2024)]
    rows += [economy("Czechland", 2012, 0), economy("czech shore", 2015, -40)]
    for country in ("Czechland", 'Czech "Isles",\r\nžluté\\ ', "czech shore", None):
        for year in range(2004, 2025):
            for _ in range(_sample_with_edge_cases(rng, 1, 0, 2)):
                gdp = _sample_with_edge_cases(rng, rng.randrange(78, 86), None)
                rows.append(economy(country, year, gdp, rng.choice([None, 0, 7])))
    return _add_duplicates(rng, rows)


def _make_edge_case_revisions(rng: random.Random, price_ids: list[int]) -> list[dict]:
    target_ids = [*rng.sample(sorted(price_ids), 120), *range(1, 15), None]
    rows = [
        revision(
            revision_id,
            rng.choice(target_ids),
            _sample_with_edge_cases(
                rng, rng.choice(["upsert", "upsert", "delete"]), "UPSERT", "hold", None
            ),
            date(2020, 1, rng.randrange(1, 4)),
            _sample_with_edge_cases(rng, rng.randrange(1, 12), None, 99),
            _sample_with_edge_cases(rng, rng.randrange(2005, 2026), None),
            _sample_with_edge_cases(rng, rng.randrange(5, 20) / 100, None),
        )
        for revision_id in rng.sample(range(1, 9000), 300)
    ]
    return _add_duplicates(rng, rows)
