"""Structured Streaming jobs over incoming log and dump files.

Server clocks can be skewed by years and matching records can arrive days apart, so no watermark could
evict state without changing results. The jobs therefore persist their state in tables, where it uses
no executor memory and hot keys can be split as in any batch job.
"""
