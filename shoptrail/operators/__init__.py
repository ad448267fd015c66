"""DataFrame-to-DataFrame transformations.

Arguments are named for their grain. ``sessions``, ``views`` and ``orders`` are rows of the input
tables, possibly filtered or with extra columns. ``totals`` are sessions with the columns added by
:func:`~shoptrail.operators.sessions.with_order_totals`; operators that use channels require the columns from
:func:`~shoptrail.operators.sessions.with_channel_and_order_totals`. ``records`` have one row per session and order.
"""
