WITH accounts AS (
    SELECT user_id, min(user_id) OVER same AS kept_user_id, sum(user_balance) OVER same AS balance
    FROM user_account
    WINDOW same AS (PARTITION BY user_email, if(trim(user_email, ' ') != '', NULL, user_id))
),
profiles AS (
    SELECT profile_id, min(profile_id) OVER same AS kept_profile_id,
           coalesce(accounts.kept_user_id, user_id) AS owner_id, balance
    FROM passenger_profile LEFT JOIN accounts USING (user_id)
    WINDOW same AS (
        PARTITION BY kept_user_id, profile_first_name, profile_last_name,
            if(kept_user_id IS NOT NULL AND trim(profile_first_name, ' ') != ''
               AND trim(profile_last_name, ' ') != '', NULL, profile_id)
    )
),
sold AS (
    SELECT kept_profile_id, count(*) AS n FROM ticket JOIN profiles USING (profile_id) GROUP BY ALL
),
reserved AS (
    SELECT kept_profile_id, count(*) AS n
    FROM seat_reservation JOIN profiles USING (profile_id) GROUP BY ALL
)
SELECT profile_id, kept_profile_id, owner_id AS kept_user_id,
       CAST(balance AS DECIMAL(20, 2)) AS user_balance, coalesce(sold.n, 0) AS tickets,
       coalesce(reserved.n, 0) AS reservations
FROM profiles LEFT JOIN sold USING (kept_profile_id) LEFT JOIN reserved USING (kept_profile_id)
