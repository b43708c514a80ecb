"""boxpulse: subscription-commerce KPIs on Spark.

Computes live subscribers, new self and gift subscriptions, product orders,
cancellations and waitlist joins for every market, segment and reporting
period of a subscription-box shop, and delivers them as one long KPI table,
dashboard boards, series, snapshots and streams.  Everything is a lazy
DataFrame plan; the only actions are the sinks.
"""

__version__ = "0.1.0"
