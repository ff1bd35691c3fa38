"""Structured Streaming versions of the service and validation views.

The transaction feed is read as a stream in upload order. Results are kept
current as rows arrive, late rows included however late: state lives in the
state store (RocksDB recommended, see :data:`farelens.session.RECOMMENDED_CONF`)
and the checkpoint folder makes every sink exactly-once across restarts.
"""
