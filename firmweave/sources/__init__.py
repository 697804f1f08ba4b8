"""Source table definitions: schemas, allowed values and limits."""
