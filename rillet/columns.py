"""Reserved column names shared by all operators.

A micro-batch stream carries four implicit attributes that a plain table lacks.
They travel as ordinary columns so that Catalyst sees and optimises them:

``_key``    the current business key (string); absent while a flow is unkeyed.
``_ts``     the clock: a chosen timestamp column, or the broker arrival time.
``_seq``    an orderable tie-breaker, such as an event sequence or broker offset.
``_batch``  exclusive end of the batch or window in epoch milliseconds; when it is
            absent the whole input is one batch.
``_hour``   start of the clock's hour in epoch milliseconds, on rows that are stored so that
            each hour lies in one part.  Steps that group by it as well need no shuffle; it
            is there only while each batch lies within one hour.
"""

KEY = "_key"
TS = "_ts"
SEQ = "_seq"
BATCH = "_batch"
HOUR = "_hour"

RESERVED = (KEY, TS, SEQ, BATCH, HOUR)


def payload_columns(df):
    """Names of the columns of ``df`` that are not reserved."""
    return [c for c in df.columns if c not in RESERVED]
