"""Record layouts of the monitor's inputs and outputs."""

from __future__ import annotations

# The nine fields of an order event, in the producer's order.
ORDER_FIELDS = ["id", "money", "state", "bank_no", "agent_id", "merchant_id",
                "group_id", "term_type", "trade_time"]

# Attempt and success states of an order.
ATTEMPT_STATE = "1"
SUCCESS_STATE = "2"

# Watch-list rows of this type are watched.
WATCHED_TYPE = "1"
