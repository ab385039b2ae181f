"""Friend graph analytics, implemented as joins and aggregations over edge tables."""
