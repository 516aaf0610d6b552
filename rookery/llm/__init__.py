"""Preparation of language-model training data: filters, deduplication, tagging, packing and token files.

Every module holds one operator on a table of texts and the job that runs it
over a folder of Parquet tables. No other part of the library imports this
package.
"""
