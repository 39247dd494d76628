"""Load plans: end-to-end jobs that move data from a source to a published table.

Every job is atomic, and all except the downloads are idempotent.
"""
