"""Column -> Column building blocks shared by every job."""

from turfstat.functions.numeric import (DEC, dec, exact_sum, fill_zero_numeric, is_non_finite, mean_dec,
                                        null_non_finite, ratio)
from turfstat.functions.periods import (month_start, preceding_sunday, previous_month_start, report_week,
                                        week_end)
from turfstat.functions.text import (comparison_key, first_letter_onwards, leading_token, name_prefix,
                                     path_segment, split_person_name, starts_with_ci, technician_label)

__all__ = [
    "DEC", "dec", "exact_sum", "fill_zero_numeric", "is_non_finite", "mean_dec", "null_non_finite", "ratio",
    "month_start", "preceding_sunday", "previous_month_start", "report_week", "week_end",
    "comparison_key", "first_letter_onwards", "leading_token", "name_prefix", "path_segment",
    "split_person_name", "starts_with_ci", "technician_label",
]
