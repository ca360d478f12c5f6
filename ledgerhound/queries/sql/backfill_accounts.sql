SELECT customer_id,
       regexp_replace(md5(concat_ws(':', '42:account', (SELECT count(*) FROM accounts), customer_id)),
                      '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5') AS account_id,
       if(('0x' || left(md5(concat_ws(':', '42:account type', customer_id)), 15))::BIGINT % 2 = 0,
          'Savings', 'Checking') AS account_type,
       ((('0x' || left(md5(concat_ws(':', '42:balance', customer_id)), 15))::BIGINT % 900001 + 100000)
           * 0.01)::DECIMAL(12,2) AS balance
FROM customers ANTI JOIN accounts USING (customer_id)
