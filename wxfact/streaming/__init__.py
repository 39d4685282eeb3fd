"""Structured Streaming jobs over arriving observation landings and solar documents.

A feed is a folder that producers add Parquet files to. An observation landing
arrives as one record: the landed file's metadata with its data lines nested
(see ``landings.pack_landings``), so a landing is never split across
micro-batches. Solar documents arrive as ``solar_docs`` rows. Every job writes
through a checkpointed sink, so a stopped query resumes where it left off and
never loses or repeats a landing.
"""
