"""Retail sales analytics on Spark: cleaning, normalized loads, rules, star schema, reports and audits."""
