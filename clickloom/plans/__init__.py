"""The three fact tables: their definitions, full builds, incremental refreshes and published layouts."""
