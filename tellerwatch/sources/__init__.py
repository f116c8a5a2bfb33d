"""Reading and writing: schemas, input tables, stored tables, topics, payloads and exports."""
