"""The parsing and rounding rules as DuckDB expressions.

The ``*_sql`` modules reimplement each job in plain SQL, using views over a data directory's
inputs. They share no logic with the Spark code, and the tests compare the two.
"""

_WHITESPACE_PATTERN = r"[ \t-\r]*"
_NUMBER_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "decimal": r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?",
}


def number(text: str, data_type: str = "bigint") -> str:
    """Build SQL that parses text as a number, yielding null if it is invalid."""
    pattern = _NUMBER_PATTERNS["decimal" if data_type.startswith("decimal") else "int"]
    return f"try_cast(regexp_extract({text}, '^{_WHITESPACE_PATTERN}({pattern}){_WHITESPACE_PATTERN}$', 1) AS {data_type})"


def parse_date_sql(text: str) -> str:
    """Build SQL that parses text as a date, yielding null if it is invalid."""
    matches_format = (
        f"regexp_full_match({text}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')"
    )
    return f"if({matches_format} AND {text} NOT LIKE '%0000', try_strptime({text}, '%m/%d/%Y'), NULL)::date"


def asc_nulls_first_sql(*columns: str) -> str:
    """Build an ascending ORDER BY list with nulls first."""
    return ", ".join(f"{column} NULLS FIRST" for column in columns)


def total(amount: str) -> str:
    """Build SQL that sums a monetary amount."""
    return f"sum({amount})::decimal(18,2)"


def _divide_half_even_sql(dividend: str, divisor: str) -> str:
    quotient = f"({dividend}) // {divisor}"
    twice_remainder = f"2 * (({dividend}) % {divisor})"
    return f"({quotient} + ({twice_remainder} + {quotient} % 2 > {divisor})::int)"


def mean(amount: str, per: str = "") -> str:
    """Build SQL for a mean amount, rounded half away from zero to 6 places, then half even to 2."""
    count = f"nullif({per or f'count({amount})'}, 0)"
    micros = f"(2 * (abs(sum({amount})) * 1000000)::hugeint + {count}) // (2 * {count})"
    cents = f"sign(sum({amount})) * {_divide_half_even_sql(micros, '10000')}"
    return f"(({cents})::decimal(20,0) * 0.01)::decimal(18,2)"


def growth_pct_sql(amount: str, base: str) -> str:
    """Build SQL for the exact percent change, rounded half even to two places."""
    scaled_change = f"(abs({amount} - {base})::decimal(30,2) * 1000000)::hugeint"
    abs_base_cents = f"nullif((abs({base})::decimal(30,2) * 100)::hugeint, 0)"
    return f"(sign({amount} - {base}) * sign({base}) * {_divide_half_even_sql(scaled_change, abs_base_cents)} / 100)"


def correlation_sql(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation of non-null pairs; null if either input is constant."""
    return (
        f"if(count(DISTINCT {x}) > 1 AND count(DISTINCT {y}) > 1, corr({x}, {y}), NULL)"
    )


# Staged records that have all the fields required for a sale.
STAGED_SALES = f"""
SELECT * REPLACE ({parse_date_sql("sale_date")} AS sale_date, nullif(store_state, '') AS store_state)
FROM staged_batches
WHERE {parse_date_sql("staged_batches.sale_date")} IS NOT NULL
  AND sale_customer_id IS NOT NULL AND sale_seller_id IS NOT NULL AND sale_product_id IS NOT NULL
  AND sale_quantity IS NOT NULL AND sale_total_price IS NOT NULL
  AND store_name IS NOT NULL AND store_city IS NOT NULL AND store_country IS NOT NULL
"""
