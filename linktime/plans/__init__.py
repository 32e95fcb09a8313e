"""End-to-end batch jobs, from input tables to models, predictions and reports."""
