with before as (
    from (
        select distinct transaction_id, columns(* exclude (transaction_id, loaded_at))::varchar
        from transaction_ft
    ) unpivot include nulls (old_value for column_name in (columns(* exclude (transaction_id))))
),
after as (
    from (
        select transaction_id, columns(* exclude (transaction_id, outcome))::varchar
        from {loads/merge_fact_corrections}
    ) unpivot include nulls (new_value for column_name in (columns(* exclude (transaction_id))))
)
select transaction_id, column_name, old_value, new_value
from before join after using (transaction_id, column_name)
where old_value is distinct from new_value
