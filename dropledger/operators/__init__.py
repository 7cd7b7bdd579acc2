"""Generic relational operators built from DataFrame primitives."""

from dropledger.operators.dedup import first_by
from dropledger.operators.keys import assign_ids, max_id
from dropledger.operators.merge import anti_join_new, missing_from, upsert

__all__ = ["anti_join_new", "assign_ids", "first_by", "max_id", "missing_from", "upsert"]
