select user_id, user_email, user_balance, user_role from user_account
