"""Column helpers shared by the operators: all built from Spark expressions."""

from taxiflow.functions.columns import (
    bands,
    business_hour,
    first_match,
    haversine_km,
    join_reasons,
    period_of_hour,
    safe_div,
    tie_average_pct_rank,
)

__all__ = [
    "bands",
    "business_hour",
    "first_match",
    "haversine_km",
    "join_reasons",
    "period_of_hour",
    "safe_div",
    "tie_average_pct_rank",
]
