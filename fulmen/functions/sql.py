"""SQL fragments for composing larger expressions."""


def struct_sql(fields: dict[str, str]) -> str:
    """Build a struct expression from a mapping of field names to SQL expressions."""
    return f"struct({', '.join(f'{expr} AS {name}' for name, expr in fields.items())})"


def floor_div_sql(value: str, divisor: int) -> str:
    """Build an integer floor division expression; `div` alone truncates towards zero."""
    return f"(({value}) div {divisor} - int(({value}) % {divisor} < 0))"
