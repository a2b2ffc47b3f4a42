"""tabforge: Spark-native preparation and modelling of tabular data.

The library turns raw grant-monitoring inputs (tax-filing indexes, filing
XML documents, filings-API responses, rules tables, questionnaires and model
inputs) into clean tables and model outputs.  Everything is expressed as
DataFrame transformations so Catalyst plans, prunes and parallelises the work.

Layout
------
functions/   Column -> Column helpers (text, dates, codes, amounts)
sources/     table readers and writers (Parquet, CSV, XML members, JSON, HTML,
             archives, workbooks, JDBC, HTTP with an injected transport)
operators/   DataFrame -> DataFrame operators, fitted feature transformers,
             splits, models and the data-parallel network trainer
plans/       end-to-end jobs: filing loads, API loads, fiscal-year roll-forward,
             house-price, survival and risk-level modelling
streaming/   the Structured Streaming form of the API filings load
"""

__version__ = "0.1.0"
