with first_accounts as (
    select * from user_account
    qualify row_number() over (partition by user_email order by user_id) = 1
)
select distinct request_id, user_email, user_balance
from lookup_request left join first_accounts using (user_email)
where request_kind = 'USER_BALANCE'
