"""Structured Streaming jobs that update ledger tables as files arrive.

They take the same directories as the batch jobs. None of them sets a watermark: late payments and
edits must never be dropped, so state is kept in ledger tables instead of an expiring state store.
"""
