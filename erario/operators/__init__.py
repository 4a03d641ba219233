"""Lazy DataFrame operators over the spending ledger and the report files."""
