SELECT * FROM (VALUES
    (1, 'session_start', NULL), (2, 'menus', 1), (3, 'tab', 2), (4, 'payment/approval', 3),
    (5, 'success', 4), (6, 'failed', 4)
) AS lines(step_no, process, base_no)
