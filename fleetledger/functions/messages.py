"""Format rejection messages from decisions and parse published messages."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    size,
    when,
)

from fleetledger.functions.json_text import JSON_STRING, parse_json_array_items, quote
from fleetledger.functions.outcomes import (
    ALREADY_YOURS,
    CANCEL_BY_OTHER,
    HELD_BY_OTHER,
    NOT_RESERVED,
)

# Downstream consumers match on this exact wording. The placeholders are, in order, the user, the
# requested model and the current renter, each serialized as a JSON value.
MESSAGE_TEMPLATES = {
    NOT_RESERVED: "User %s tried to cancel reservation of not reserved car %s",
    ALREADY_YOURS: "User %s already reserved this car %s",
    HELD_BY_OTHER: "User %s tried to reserve car %s already reserved by another user %s",
    CANCEL_BY_OTHER: "User %s tried to cancel car %s reservation already reserved by another user %s",
}
_PLACEHOLDER = "%s"
_VALUE = f"{JSON_STRING}|null"


@cache
def rejection_message() -> Column:
    """Return the rejection message for a decision row, or null if the request was not rejected."""
    outcome = col("outcome")

    def get_fragment(index: int) -> Column:
        fragments = {
            name: template.split(_PLACEHOLDER)
            for name, template in MESSAGE_TEMPLATES.items()
        }
        return coalesce(
            *(
                when(outcome == name, parts[index])
                for name, parts in fragments.items()
                if index < len(parts)
            )
        )

    # Quote each value once rather than once per template to keep the generated code small.
    segments = [
        when(
            get_fragment(index).isNotNull(),
            concat(quote(col(name)), get_fragment(index)),
        ).otherwise("")
        for index, name in enumerate(("user_name", "request_model", "renter_name"), 1)
    ]
    return when(get_fragment(0).isNotNull(), concat(get_fragment(0), *segments))


def extract_message_values(message: Column) -> Column:
    """Extract and decode the JSON values in a message."""
    return parse_json_array_items(
        array_join(regexp_extract_all(message, lit(_VALUE), 0), ",")
    )


def extract_message_template(message: Column) -> Column:
    """Recover a message's template by replacing each value with a placeholder."""
    return regexp_replace(message, _VALUE, _PLACEHOLDER)


def match_message_outcome(message_template: Column, values: Column) -> Column:
    """Return the outcome that matches the template and the number of values, or null if none does."""
    outcome_cases = [
        when(
            (message_template == template)
            & (size(values) == template.count(_PLACEHOLDER)),
            outcome,
        )
        for outcome, template in MESSAGE_TEMPLATES.items()
    ]
    return coalesce(*outcome_cases)
