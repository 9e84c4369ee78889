"""Column expressions: code flags, feature derivations, periods and scores."""

from loanrisk.functions.codes import (
    is_default_closure,
    is_delinquent,
    label_from_counts,
    monthly_default_flag,
    threshold_label,
)
from loanrisk.functions.features import (
    in_range,
    is_valid_loan,
    metro_indicator,
    normalize_flag,
    range_filter,
    validation_reason,
)
from loanrisk.functions.scoring import linear_score, predicted_class, probability

__all__ = [
    "in_range",
    "is_default_closure",
    "is_delinquent",
    "is_valid_loan",
    "label_from_counts",
    "linear_score",
    "metro_indicator",
    "monthly_default_flag",
    "normalize_flag",
    "predicted_class",
    "probability",
    "range_filter",
    "threshold_label",
    "validation_reason",
]
