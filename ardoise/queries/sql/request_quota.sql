SELECT kind, call_id, account, window_start, used, admitted FROM ordered_requests JOIN ledger USING (account, turn)
