"""Reusable DataFrame operators."""

from crumbline.operators.dedup import keep_first
from crumbline.operators.ids import assign_dense_ids
from crumbline.operators.namegroups import name_group_map
from crumbline.operators.rules import Checked, with_rules

__all__ = ["Checked", "assign_dense_ids", "keep_first", "name_group_map", "with_rules"]
