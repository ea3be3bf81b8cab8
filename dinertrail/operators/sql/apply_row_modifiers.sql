SELECT row_id, datetime, user_pseudo_id, order_id, uri, css_path_labeled FROM {{modified_events}}
