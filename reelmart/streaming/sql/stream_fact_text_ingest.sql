select transaction_id, line_id, count(*) over same_transaction as versions,
       * exclude (transaction_id, line_id)
from {loads/import_fact_text}
window same_transaction as (partition by transaction_id)
qualify line_id = max(line_id) over same_transaction
