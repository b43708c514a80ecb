"""Reusable table operators the metrics are built from."""

from boxpulse.operators.arrival import prior_max
from boxpulse.operators.balance import count_negative, net_balance, signed
from boxpulse.operators.fill import key_spine, tally
from boxpulse.operators.ranking import first_per_group, rank_key
from boxpulse.operators.signature import set_signature

__all__ = [
    "count_negative", "first_per_group", "key_spine", "net_balance", "prior_max", "rank_key",
    "set_signature", "signed", "tally",
]
