"""Monitoring checks that verify the expected data arrived, which a successful run alone does not guarantee."""
