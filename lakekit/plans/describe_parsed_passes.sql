-- Columns of the typed pass-event view.
SELECT * FROM (VALUES
  ('player_id', 'bigint', NULL),
  ('event_name', 'string', NULL),
  ('event_step', 'bigint', NULL),
  ('event_params', 'struct<clock_time:bigint,mid:string,pass_details:array<string>,pass_diff:double,pass_rel_angle:double,pass_result_details:array<string>,passer_attr:bigint,passer_char:bigint,power_meter:double,receive_loc:array<double>,receiver_char:bigint,start_loc:array<double>,target_loc:array<double>,touch_part:string,type:string>', NULL)
) AS t(col_name, data_type, comment)
