"""The pipeline's models and analyses.

Each model is a function of DataFrames (plus ``Tracking`` parameters) that
returns a DataFrame; ``jobs`` runs them over a folder of Parquet tables and
``refresh`` runs the whole pipeline into a warehouse.
"""
