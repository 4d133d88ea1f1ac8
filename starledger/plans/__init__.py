"""Jobs: each reads its tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the landed
feed ``invoice_lines.parquet`` and the stored warehouse tables
``dim_customer``, ``dim_date``, ``dim_product`` and ``fact_invoices``.
"""
