"""Structured Streaming jobs that keep ledger tables current as rows and files arrive.

Every job keeps its progress in a checkpoint folder and writes each micro-batch so
that replaying it after a failure leaves the same result: rows are written under a
partition named by the batch id with dynamic partition overwrite, or merged under a
batch id recorded in a commit log.
"""
