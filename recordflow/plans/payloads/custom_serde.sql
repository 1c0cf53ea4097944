SELECT draft_id,
       coalesce(lpad(hex(strlen(user_name)), 8, '0') || hex(encode(user_name)), 'FFFFFFFF')
       || coalesce(lpad(hex(strlen(item_name)), 8, '0') || hex(encode(item_name)), 'FFFFFFFF')
       || coalesce('01' || lpad(hex(quantity), 16, '0'), '00') AS value_hex,
       user_name, item_name, quantity
FROM order_drafts
