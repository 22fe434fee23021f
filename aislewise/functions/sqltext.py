"""Assembly of the SQL check statements kept beside each query.

Each check is plain SQL over the ten raw tables (registered under their own
names). Shared steps are written once as named common table expressions and
combined here into one ``WITH`` statement per check.
"""

from __future__ import annotations


def with_ctes(ctes: list[tuple[str, str]], select: str) -> str:
    """``WITH name AS (body), ... select``; repeated names are kept once."""
    seen: dict[str, str] = {}
    for name, body in ctes:
        seen.setdefault(name, body)
    parts = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in seen.items())
    return f"WITH {parts}\n{select}" if parts else select


# Half-away-from-zero rounding, the same formula the Spark side uses.
def sql_round(expr: str, places: int) -> str:
    scale = float(10**places)
    return f"(sign(({expr})::DOUBLE) * floor(abs(({expr})::DOUBLE) * {scale} + 0.5) / {scale} + 0.0)"
