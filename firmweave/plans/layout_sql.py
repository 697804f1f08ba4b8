"""DuckDB SQL for the change feed of a company table upsert."""

from firmweave.plans.loading_sql import PREPARED, UPSERT_CTE
from firmweave.plans.shared_sql import query

_CHANGED_COLUMN_EXPRS = ", ".join(
    f"CASE WHEN was.{column} IS DISTINCT FROM now.{column} THEN '{column}' END"
    for column in """company_name company_name_normalized website hq_country no_of_locations industry
        number_of_employees company_size is_it_delisted stock_exchange_code revenue founding_year contact_email
        contact_phone keywords products_offered services_offered data_quality_score last_updated created_at""".split()
)

LOAD_CHANGES = query(
    PREPARED,
    UPSERT_CTE,
    f"""SELECT now.uen, if(was.uen IS NULL, 'inserted', 'updated') AS change,
        list_filter([{_CHANGED_COLUMN_EXPRS}], lambda name: name IS NOT NULL AND was.uen IS NOT NULL) AS changed_columns
    FROM (SELECT * FROM upserted EXCEPT SELECT * FROM companies) now LEFT JOIN companies was ON was.uen = now.uen""",
)
